"""The cheapest edits that give a conversation a sound structure.

A sound conversation is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn.  ``Repair`` reads turns one by one and keeps
the cheapest way to each structural state (Viterbi).  Ways share their past in
a tree of backpointers; as soon as all of them agree on an edit, it is handed
out and forgotten.  What is held is the part on which they still differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

#: What an edit costs: keep, change the role, delete, insert an empty turn.
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
#: What it costs to leave a truncated turn in the conversation.
TRUNCATED_COST = 1
#: Faults that only deleting the turn mends.
HOPELESS = ("blank", "duplicate")

#: The initials of roles that may follow a state; a state is the initial of the last role, or empty at the start.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
#: States in which a conversation may end.
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
#: The inserted roles that lead from one state to others, the shortest way to each.
INSERTS = {"": ("", "u", "ua"), "s": ("", "u", "ua"), "u": ("", "a"), "a": ("", "u")}
#: From any state, two insertions and one deletion make up for being in another one.  A way that costs more
#: than the cheapest by over this can neither win nor tie.
MARGIN = 2 * COSTS["I"] + COSTS["D"]


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class Edit(NamedTuple):
    """One edit; ``source`` is the turn it applies to (None: inserted), ``role`` the role it leaves (None: deleted)."""

    kind: str
    role: str | None
    source: Turn | None


class Node:
    """The edits up to one turn, from the node before it; ``children`` are the references that keep it alive."""

    __slots__ = ("parent", "edits", "children")

    def __init__(self, parent: Node | None, edits: list[Edit]):
        self.parent, self.edits, self.children = parent, edits, set()
        if parent:
            parent.children.add(self)


class Way(NamedTuple):
    cost: int
    state: str
    node: Node


def _choices(state: str, turn: Turn) -> Iterator[tuple[int, str, str, str | None]]:
    """Every edit of a turn in a state: its cost, its kind, the state after it and the role it leaves."""
    yield COSTS["D"], "D", state, None
    if turn.fault in HOPELESS:
        return
    extra = TRUNCATED_COST if turn.fault == "truncated" else 0
    for initial in NEXT[state]:
        if turn.role[:1] == initial:
            yield COSTS["K"] + extra, "K", initial, turn.role
        elif initial in ROLES:
            yield COSTS["R"] + extra, "R", initial, ROLES[initial]


class Repair:
    """Edits of one conversation: the cheapest, and among those the first by the letters of their kinds.

    The ways to the states are held in the order of their whole strings of
    letters.  No such string begins another one, as each ends with the edit of
    the last turn; so the order of two longer strings is that of the ways they
    extend, then that of the letters added, and no string is compared again.
    """

    def __init__(self) -> None:
        self.root = Node(None, [])
        self.ways = [Way(0, "", self.root)]

    def add(self, turn: Turn) -> Iterator[Edit]:
        """Take the next turn; yields the edits on which all ways now agree."""
        best: dict[str, tuple] = {}
        for rank, way in enumerate(self.ways):
            for inserted in INSERTS[way.state]:
                before = way.cost + COSTS["I"] * len(inserted)
                for cost, kind, state, role in _choices(inserted[-1:] or way.state, turn):
                    found = (before + cost, rank, "I" * len(inserted) + kind, inserted, role)
                    if state not in best or found[:3] < best[state][:3]:
                        best[state] = found
        limit = min(found[0] for found in best.values()) + MARGIN
        old, ways = self.ways, []
        for state, (cost, rank, letters, inserted, role) in sorted(best.items(), key=lambda item: item[1][1:3]):
            if cost <= limit:
                edits = [Edit("I", ROLES[initial], None) for initial in inserted] + [Edit(letters[-1], role, turn)]
                ways.append(Way(cost, state, Node(old[rank].node, edits)))
        self.ways = ways
        for way in old:
            self._release(way.node)
        yield from self._agreed()

    def end(self) -> Iterator[Edit]:
        """The remaining edits."""
        ends = []
        for rank, way in enumerate(self.ways):
            for inserted in INSERTS[way.state]:
                if (inserted[-1:] or way.state) in ENDS:
                    ends.append((way.cost + COSTS["I"] * len(inserted), rank, inserted))
        _, rank, inserted = min(ends, key=lambda end: (end[0], end[1], len(end[2])))
        last = Node(self.ways[rank].node, [Edit("I", ROLES[initial], None) for initial in inserted])
        for way in self.ways:
            self._release(way.node)
        self.ways = [Way(0, "", last)]
        yield from self._agreed()

    def _release(self, node: Node) -> None:
        """Drop a node, and those before it, once nothing follows from it."""
        while node is not self.root and not node.children:
            node.parent.children.discard(node)
            node = node.parent

    def _agreed(self) -> Iterator[Edit]:
        """Move the root to the last ancestor that all ways share."""
        while len(self.root.children) == 1:
            self.root = self.root.children.pop()
            self.root.parent = None
            yield from self.root.edits
            self.root.edits = []
