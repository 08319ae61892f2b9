import datetime

import pytest

from moderato.operators import moderation as MOD
from moderato.operators import naive_bayes as nb
from moderato.plans import history_jobs

DAY = datetime.datetime(2024, 5, 2, tzinfo=datetime.UTC)


def test_words_added_later_are_masked_in_the_history(spark, tmp_path):
    # Made-up words and messages.
    hour = datetime.timedelta(hours=1)
    entries = [("foo", DAY - hour), ("bar", DAY), ("baz", DAY + hour), ("foo", DAY + hour)]
    lexicon = spark.createDataFrame([(w, "mask", t) for w, t in entries] + [("seeded", "seed", DAY + 48 * hour)], "word string, list_name string, added_at timestamp")
    assert history_jobs.old_and_new_words(lexicon) == (["foo"], ["bar", "baz"])
    assert history_jobs.old_and_new_words(lexicon, DAY + hour) == (["bar", "foo"], ["baz"])
    model = nb.fit(spark.createDataFrame([("xau", 1), ("vui", 0)], "text string, label int"))
    texts = [" BAR \t vui baz", "foo bar", "foo", None, "", "vui", "<bar>foo bar"]
    messages = spark.createDataFrame(list(enumerate(texts)), "msg_id long, text string")
    folder = str(tmp_path / "history")
    history_jobs.save_history(MOD.explain(messages, model, 0.9, ["foo"]), folder)
    found = sorted(map(tuple, history_jobs.remask_history(spark, folder, lexicon).collect()))
    assert found == [
        (0, " BAR \t vui baz", " *** \t vui ***", ["bar", "baz"], True),
        (1, "*** bar", "*** ***", ["bar"], False),
        (6, "*** bar", "*** ***", ["bar"], False),
    ]
    whole = MOD.explain(messages, model, 0.9, ["bar", "baz", "foo"]).select(*history_jobs.HISTORY_COLUMNS)
    want = sorted(map(repr, whole.collect()))
    assert sorted(map(repr, history_jobs.read_history(spark, folder).collect())) == want
    assert history_jobs.remask_history(spark, folder, lexicon).isEmpty()
    assert sorted(map(repr, history_jobs.read_history(spark, folder).collect())) == want
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        history_jobs.save_history(whole, folder)
