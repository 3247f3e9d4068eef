"""Synthetic text generation and the edge-case rows that every operator must handle."""

import random

from tests.support import create_df

_SYLLABLES = "ba ke li mo nu ra se ti vo zu dra fen gil hop".split()
_COMMON = "the of and to in is that it for on".split()


class TextGenerator:
    """Generate random text from a few common words and many rare ones."""

    def __init__(self, seed, syllables=_SYLLABLES, common_words=_COMMON):
        self.draw = random.Random(seed)
        self._syllables = syllables
        self._common = common_words

    def words(self, count):
        rare_words = (
            "".join(self.draw.choices(self._syllables, k=self.draw.randint(2, 4)))
            for _ in range(count)
        )
        return [
            self.draw.choice(self._common) if self.draw.random() < 0.35 else word
            for word in rare_words
        ]

    def text(self, count):
        return " ".join(
            word + self.draw.choice([""] * 8 + [",", "."]) for word in self.words(count)
        )


LONG_TEXT = TextGenerator(99).text(60_000)

EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\v\f"),
    (-4, "12 345 !!!"),
    (-5, LONG_TEXT),
    (-6, "x" * 20_000),
    (-7, "Straße İstanbul 東京 🙂 a b c \0 it's  <|endoftext|> \n end "),
    (-8, "twice the same row"),
    (-8, "twice the same row"),
    (None, "a row without an id"),
    (None, None),
]


def create_documents_df(spark, rows, num_partitions=3):
    return create_df(spark, "doc_id long, text string", rows).repartition(
        num_partitions
    )


def with_conflicting_columns(df, *column_names):
    """Add the named columns to ``df``, plus one whose name requires quoting."""
    return df.selectExpr(
        "*", *(f"'mine' as {name}" for name in column_names), "1 as `a.b c`"
    )
