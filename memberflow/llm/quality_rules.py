"""Quality rules for texts, applied as a short-circuit cascade.

A document is kept if it breaks no rule.  Rules differ in cost and in how many
texts they reject, so each task first applies all of them to a sample of its own
documents, and then stops at the first broken rule, in the order of rejections
per second.  The order changes how long a task takes, never what it keeps.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from time import perf_counter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents of each task that all rules are applied to, to learn their cost and how many they reject.
SAMPLE = 200
#: Bytes between words.
SPACES = b" \t\n\v\f\r"
#: Characters that markup, code and tables have more often than prose.
SYMBOLS = b"#*$%&|<>"
#: Words in the windows that count as repeated.
WINDOW = 3


class Text:
    """A text and its measures, each taken once, when it is first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def data(self) -> bytes:
        return self.text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def word_chars(self) -> int:
        """Characters in words."""
        return len(self.text) - len(self.data) + len(self.data.translate(None, SPACES))

    @cached_property
    def symbols(self) -> int:
        return len(self.data) - len(self.data.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that have a word."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @cached_property
    def repeated_lines(self) -> int:
        """Lines with a word that equal an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def cut_lines(self) -> int:
        """Lines that end in an ellipsis."""
        return sum(line.rstrip().endswith((b"...", "…".encode())) for line in self.lines)

    @cached_property
    def letterless_words(self) -> int:
        return sum(not any(map(str.isalpha, word.decode())) for word in self.words)

    @cached_property
    def repeated_words(self) -> int:
        """Words in windows that the text has twice or more."""
        windows = list(zip(*(self.words[n:] for n in range(WINDOW))))
        counts = Counter(windows)
        if len(counts) == len(windows):
            return 0
        found = end = 0
        for start, window in enumerate(windows):
            if counts[window] > 1:
                found += start + WINDOW - max(start, end)
                end = start + WINDOW
        return found


class Rule(NamedTuple):
    name: str
    broken: Callable[[Text], bool]


#: Bounds as they are usual for web text; they hold for any language written with spaces.
RULES = (
    Rule("under 50 words", lambda t: len(t.words) < 50),
    Rule("over half of the words repeated", lambda t: t.repeated_words > 0.5 * len(t.words)),
    Rule("a symbol for every ten words", lambda t: t.symbols > 0.1 * len(t.words)),
    Rule("words too short or too long", lambda t: not 2 * len(t.words) <= t.word_chars <= 15 * len(t.words)),
    Rule("over half of the lines repeated", lambda t: t.repeated_lines > 0.5 * len(t.lines)),
    Rule("over a fifth of the words without a letter", lambda t: t.letterless_words > 0.2 * len(t.words)),
    Rule("over 30 % of the lines cut off", lambda t: t.cut_lines > 0.3 * len(t.lines)),
)


class Cascade:
    """Applies rules to one text after the other, in the best order learned so far."""

    def __init__(self, rules: Sequence[Rule], sample: int):
        self.rules, self.left = list(rules), sample
        self.seconds, self.rejected = Counter(), Counter()

    def keeps(self, text: Text) -> bool:
        if self.left > 0:
            return self._learn(text)
        return not any(rule.broken(text) for rule in self.rules)

    def _learn(self, text: Text) -> bool:
        kept = True
        for rule in self.rules:
            start = perf_counter()
            broken = rule.broken(Text(text.text))
            self.seconds[rule.name] += perf_counter() - start
            self.rejected[rule.name] += broken
            kept = kept and not broken
        self.left -= 1
        if self.left == 0:
            # Half a rejection more for each: rules that rejected nothing come last, the cheapest of them first.
            self.rules.sort(key=lambda r: -(self.rejected[r.name] + 0.5) / max(self.seconds[r.name], 1e-9))
        return kept


MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def drop_rule_breakers(docs: DataFrame, rules: Sequence[Rule] = RULES, sample: int = SAMPLE) -> DataFrame:
    """The documents whose ``text`` breaks no rule, with all their columns.

    Null and empty texts have no words and break the first rule.  Whole texts are
    judged, each for itself: repeated rows are all kept or all dropped.
    """

    @F.pandas_udf("boolean")
    def keeps(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cascade = Cascade(rules, sample)
        for texts in batches:
            yield pd.Series([cascade.keeps(Text(text)) for text in texts], dtype=bool)

    return docs.where(keeps("text"))


def measured(docs: DataFrame, rules: Sequence[Rule] = RULES, sample: int = SAMPLE) -> DataFrame:
    """Every document's ``doc_id``, its measures, and whether it breaks no rule (``kept``).

    A null text counts as empty; other columns are left out.
    """

    @F.pandas_udf(f"{MEASURES}, kept boolean")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        cascade = Cascade(rules, sample)
        for texts in batches:
            rows = []
            for text in map(Text, texts):
                kept = cascade.keeps(text)
                rows.append((len(text.words), text.word_chars, text.symbols, text.repeated_lines, text.repeated_words, kept))
            yield pd.DataFrame(rows, columns=[*(m.split()[0] for m in MEASURES.split(", ")), "kept"])

    return docs.select("doc_id", measure("text").alias("found")).select("doc_id", "found.*")


def rule_report(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document, with ``base_failed``: under 50 words, or over half of them repeated."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured(docs).withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
