"""Near words against all pairs, and the forms that follow from them."""

import random

from moderato.llm.spelling import near_words, spelling_variants, word_occurrences


def one_apart(a, b):
    """Whether deleting, inserting or replacing one letter of ``a`` gives ``b``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_near_words_are_all_pairs_one_letter_apart(spark):
    r = random.Random(5)
    words = {"".join(r.choices(letters, k=r.randint(1, 9))) for letters in ("ab", "abcé", "aß🙂z") for _ in range(150)}
    words |= {"a" * n for n in range(1, 30)} | {"x" * 3000, "x" * 1500 + "y" + "x" * 1500, "x" * 2999}
    found = [tuple(row) for row in near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in words for b in words if one_apart(a, b)}


def test_forms_and_roots(spark):
    # Made up for the test: misspellings of misspellings, a tie, and words without a frequent neighbour.
    counts = {"variants": 400, "variant": 40, "varient": 4, "another": 20, "amother": 2, "anither": 2, "bnother": 20, "lonesome": 3, "once only": 1, "short": 50}
    counts |= {"mother's": 2, "tiewordx": 2, "tiewordy": 30, "tiewordz": 30}
    occurrences = spark.createDataFrame([(w, 1) for w, n in counts.items() for _ in range(n)] + [(None, 1)] * 9, "word string, n long")
    found = {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in spelling_variants(occurrences).collect()}
    assert found == {
        "variants": (400, 1, None, None, "variants"),
        "variant": (40, 2, "variants", 400, "variants"),
        "varient": (4, 1, "variant", 40, "variants"),
        "another": (20, 3, None, None, "another"),
        "amother": (2, 1, "another", 20, "another"),
        "anither": (2, 1, "another", 20, "another"),
        "bnother": (20, 1, None, None, "bnother"),
        "lonesome": (3, 0, None, None, "lonesome"),
        "mother's": (2, 0, None, None, "mother's"),
        "tiewordx": (2, 2, "tiewordy", 30, "tiewordy"),
        "tiewordy": (30, 2, None, None, "tiewordy"),
        "tiewordz": (30, 2, None, None, "tiewordz"),
    }


def test_words_of_whole_texts(spark):
    docs = spark.createDataFrame([(1, "Ab-cÀÉ×x 12\nz"), (2, None), (3, ""), (None, "ŁaĀ")], "doc_id long, text string")
    assert sorted(map(tuple, word_occurrences(docs).collect()), key=str) == sorted([(1, "ab"), (1, "cÀÉ×x"), (1, "z"), (None, "a")], key=str)


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []
