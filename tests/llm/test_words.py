import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from moderato.llm.words import ALPHANUMERIC, SPACED, text_groups, words

PATTERNS = {
    "spaced": (SPACED, re.compile(r"[^\x20\x09-\x0D]+")),
    "alphanumeric": (ALPHANUMERIC, re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")),
}


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def found(texts, table):
    return [
        [bytes(table[g.data[a:b]]).decode() for a, b in zip(g.starts[i:j], g.ends[i:j], strict=True)]
        for g in words(pa.array(texts, pa.string()), table)
        for i, j in zip(g.bounds[:-1], g.bounds[1:], strict=True)
    ]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="aAzZ0 \t\n\x0b_.-éÉ日\x85\xa0", max_size=12)), max_size=6))
def test_words_are_those_of_the_pattern(texts):
    for table, pattern in PATTERNS.values():
        assert found(texts, table) == [pattern.findall(lower(t or "")) for t in texts]


def test_equal_words_and_only_those_have_equal_hashes():
    texts = ["one two ONE", "two", "on e", "twoone", ""]
    group = next(words(pa.array(texts), SPACED))
    a, b, c = group.hashes[:3]
    assert a == c != b == group.hashes[3]
    assert len(np.unique(group.hashes)) == 5


def test_slices_of_columns_keep_their_words():
    column = pa.array(["a b", None, "c", "d e f"])
    assert [len(g.hashes) for g in words(column.slice(1, 3), SPACED)] == [4]


def test_groups_are_bounded_but_hold_long_texts_whole():
    limits = np.cumsum([0, 5, 5, 50, 1, 0, 9])
    assert list(text_groups(limits, 10)) == [(0, 2), (2, 3), (3, 6)]
