"""A piece vocabulary compiled into a transducer that counts tokens.

Byte-pair merging decides how a text splits into pieces, but the split of a
text's beginning changes as the text goes on.  What can still change is
bounded by the longest piece: for every position near the end, it is enough
to know the last piece of the split up to there and how many pieces it has.
These facts are the transducer's states.  A transition reads one character
and emits the change in the number of pieces, which may be negative.

States and transitions are built when a text first needs them.
"""

from __future__ import annotations

from functools import lru_cache

SPACE = "▁"
#: Transitions, pairs and chunks kept by one worker before it starts anew, and the longest chunk kept.
MEMORY, SHORT = 500_000, 64


class CountingTransducer:
    """Counts the pieces of a text character by character.

    ``scores`` maps each mergeable piece to its score: of all neighbours whose
    joint text is a piece, the pair with the highest score merges first, the
    leftmost of equals.  A character that is no piece counts as one token for
    each of its UTF-8 bytes.
    """

    def __init__(self, scores: dict[str, float]):
        if any(SPACE in piece.lstrip(SPACE) for piece in scores):
            raise ValueError("pieces must not continue after a space that follows other text")
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.starts = {piece[:n] for piece in scores for n in range(1, len(piece))}
        self.stand_together = lru_cache(MEMORY)(self._stand_together)
        self.clear()

    def clear(self) -> None:
        """Back to the start state alone."""
        self.chunks: dict[str, int] = {}
        #: A state is the text that a longer piece may still begin in, and for each
        #: boundary in it the last piece before it and the pieces up to it, less those so far.
        self.states = [("", ((None, 0),))]
        self.numbers = {self.states[0]: 0}
        self.transitions: dict[tuple[int, str], tuple[int, int]] = {}

    def __reduce__(self):
        return CountingTransducer, (self.scores,)

    def count(self, chunk: str) -> int:
        """Tokens of a chunk that the transducer enters in its start state."""
        if (total := self.chunks.get(chunk)) is not None:
            return total
        state = total = 0
        transitions = self.transitions
        for char in chunk:
            step = transitions.get((state, char)) or self._build(state, char)
            state = step[0]
            total += step[1]
        if len(transitions) > MEMORY:
            self.clear()
        if len(self.chunks) > MEMORY:
            self.chunks.clear()
        if len(chunk) <= SHORT:
            self.chunks[chunk] = total
        return total

    def _build(self, state: int, char: str) -> tuple[int, int]:
        if char not in self.scores:
            step = 0, len(char.encode())
        else:
            text, ends = self.states[state]
            text += char
            for start in range(len(text)):
                piece = text[start:]
                last, before = ends[start]
                if piece in self.scores and (last is None or self.stand_together(last, piece)):
                    break
            emitted = before + 1
            ends = (*ends, (piece, emitted))
            keep = next((n for n in range(len(text)) if text[n:] in self.starts), len(text))
            after = text[keep:], tuple((last, pieces - emitted) for last, pieces in ends[keep:])
            number = self.numbers.setdefault(after, len(self.states))
            if number == len(self.states):
                self.states.append(after)
            step = number, emitted
        self.transitions[state, char] = step
        return step

    def _stand_together(self, left: str, right: str) -> bool:
        """Whether merging the joint text ends in exactly these two pieces."""
        return self.split(left + right) == [left, right]

    def split(self, text: str) -> list[str]:
        """The pieces of a short text, merged pair by pair."""
        parts = list(text)
        while True:
            best = max(
                ((self.scores[pair], -n) for n in range(len(parts) - 1) if (pair := parts[n] + parts[n + 1]) in self.scores),
                default=None,
            )
            if best is None:
                return parts
            n = -best[1]
            parts[n : n + 2] = [parts[n] + parts[n + 1]]
