"""Byte-pair encoding and decoding with a word-end vocabulary.

A word's merges are found with a segment tree over the ranks of its
neighbouring pairs.  The root holds the lowest rank and its leftmost place; a
merge changes three leaves and the nodes above them, so a word of n symbols
takes O(n log n) steps however long it is.  Nodes are wide, as a short list's
minimum costs no more than a few comparisons written out.
"""

from __future__ import annotations

import json
import re
from itertools import chain

from tokenizers import Tokenizer

#: Stretches of text whose ids a worker remembers, besides as many older ones, and the longest of them.
REMEMBERED, SHORT = 400_000, 64
#: Children of a node in the segment tree.
WIDTH = 32
#: A leaf is a rank times this plus the pair's place; NONE and more: the pair can't merge.
PLACES, NONE = 1 << 40, 1 << 80


class PairMerging(dict):
    """Encoder and decoder of one vocabulary; as a dict, the ids of text between spaces met so far.

    Takes the content of a tokenizer's JSON file whose words end in a suffix
    and whose decoder joins tokens by spaces.  Special tokens in a text become
    their own ids.  The file's rules for letter case and word boundaries are
    applied by the tokenizers library, once for each distinct stretch of text.
    """

    def __init__(self, content: str):
        super().__init__()
        self.content = content
        file, rules = json.loads(content), Tokenizer.from_str(content)
        model = file["model"]
        if file["decoder"] or model["unk_token"] or not model["end_of_word_suffix"] or any(x["normalized"] for x in file["added_tokens"]):
            raise ValueError("not a vocabulary of words that end in a suffix")
        self.normalize, self.words_of = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.vocabulary, self.suffix = model["vocab"], model["end_of_word_suffix"]
        pairs = [(self.vocabulary[a], self.vocabulary[b]) for a, b in model["merges"]]
        self.ranks = {pair: rank * PLACES for rank, pair in enumerate(pairs)}
        self.joined = [self.vocabulary[a + b] for a, b in model["merges"]]
        self.special = {x["content"]: x["id"] for x in file["added_tokens"]}
        self.specials = re.compile(f"({'|'.join(map(re.escape, self.special)) or '(?!)'})")
        self.tokens = {number: token for token, number in chain(self.vocabulary.items(), self.special.items())}
        self.older: dict[str, tuple[int, ...]] = {}

    def __reduce__(self):
        return PairMerging, (self.content,)

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text."""
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()
        ids: list[int] = []
        for n, part in enumerate(self.specials.split(text)):
            if n % 2:
                ids.append(self.special[part])
            else:
                ids.extend(chain.from_iterable(map(self.__getitem__, part.replace("\n", " ").split(" "))))
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text that the ids stand for: their tokens, joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, ids))

    def __missing__(self, between: str) -> tuple[int, ...]:
        if (ids := self.older.get(between)) is None:
            # Letters of ASCII alone are one word and need no other rule than lower case.
            plain = between.isascii() and between.isalpha()
            words = [between.lower()] if plain else [word for word, _ in self.words_of(self.normalize(between))]
            ids = ()
            for word in words:
                ids += self.merge([*map(self.vocabulary.__getitem__, word[:-1]), self.vocabulary[word[-1] + self.suffix]])
        if len(between) <= SHORT:
            self[between] = ids
        return ids

    def merge(self, symbols: list[int]) -> tuple[int, ...]:
        """Merge neighbours, always the leftmost pair of the lowest rank, until no pair can merge."""
        ranks, count = self.ranks.get, len(symbols)
        leaves = [ranks(pair, NONE) + place for place, pair in enumerate(zip(symbols, symbols[1:]))] + [NONE]
        levels = [leaves]
        while len(levels[-1]) > WIDTH:
            levels.append([min(levels[-1][n : n + WIDTH]) for n in range(0, len(levels[-1]), WIDTH)])
        following, previous = list(range(1, count + 1)), list(range(-1, count))
        while (best := min(levels[-1])) < NONE:
            rank, place = divmod(best, PLACES)
            gone, before = following[place], previous[place]
            after = following[place] = following[gone]
            previous[after] = place
            merged = symbols[place] = self.joined[rank]
            symbols[gone] = -1
            leaves[gone] = NONE
            leaves[place] = ranks((merged, symbols[after]), NONE) + place if after < count else NONE
            if before >= 0:
                leaves[before] = ranks((symbols[before], merged), NONE) + before
            for lower, upper in zip(levels, levels[1:]):
                for n in {(gone := gone // WIDTH), (place := place // WIDTH), (before := before // WIDTH)} - {-1}:
                    upper[n] = min(lower[n * WIDTH : (n + 1) * WIDTH])
        return tuple(symbol for symbol in symbols if symbol >= 0)
