"""Multi-step jobs: the member report, table loads, increment replay and history."""
