import datetime
import statistics
from collections import Counter, defaultdict

import brute
import pytest
from pyspark.sql import functions as F

from moderato.operators import calibration as CAL
from moderato.plans import upkeep_jobs
from moderato.plans.workspace import Workspace
from moderato.sources import store
from moderato.sources.corpus import labelled_corpus


@pytest.fixture(scope="module")
def ws(spark, small_tables):
    return Workspace(spark, small_tables)


@pytest.fixture(scope="module")
def model_dir(ws):
    return ws.save_primary("2024-01-01")


@pytest.fixture(scope="module")
def corpus(ws):
    return labelled_corpus(ws.raw_corpus).collect()


@pytest.fixture(scope="module")
def messages(ws):
    return ws.messages("text", "received_at").withColumn("at", F.unix_seconds("received_at")).collect()


def cleaned(comment):
    return brute.clean("nan" if comment["free_text"] is None else comment["free_text"])


def test_calibration_pools_and_joins_by_lines(spark):
    dev = spark.createDataFrame([(1.0, 0), (2.0, 1), (3.0, 0), (4.0, 1)], "margin double, label int")
    fitted = CAL.fit_calibration(dev)
    asked = spark.createDataFrame([(m,) for m in (-9.0, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 99.0)], "margin double")
    found = [r["p_calibrated"] for r in CAL.calibrate(asked, fitted).orderBy("margin").collect()]
    assert found == pytest.approx([0, 0, 0.25, 0.5, 0.5, 0.5, 0.75, 1, 1])
    assert CAL.fit_calibration(dev.limit(0)) is None
    assert CAL.calibrate(asked, None).filter("p_calibrated IS NOT NULL").isEmpty()


def test_calibrated_probabilities(spark, small_tables, model_dir, corpus):
    found = upkeep_jobs.calibrate_probabilities(spark, small_tables, model_dir).collect()
    labels = {r["comment_id"]: r["label"] for r in corpus if r["split"] != "train"}
    assert {r["comment_id"] for r in found} == set(labels) and len(found) == len(labels)
    dev = [r for r in found if r["split"] == "dev"]
    assert statistics.fmean(r["p_calibrated"] for r in dev) == pytest.approx(statistics.fmean(labels[r["comment_id"]] for r in dev))
    in_order = [r["p_calibrated"] for r in sorted(found, key=lambda r: r["margin"])]
    assert all(b >= a - 1e-12 for a, b in zip(in_order, in_order[1:]))
    error = spark.read.json(f"{model_dir}/calibration_error").first()
    test = [r for r in found if r["split"] == "test"]
    assert error["comments"] == len(test)
    for name in ("p_toxic", "p_calibrated"):
        assert error[f"error_of_{name}"] == pytest.approx(statistics.fmean((r[name] - labels[r["comment_id"]]) ** 2 for r in test))


def test_suspect_labels_equal_brute_force(spark, small_tables, corpus):
    train = [r for r in corpus if r["split"] == "train"]
    copies = defaultdict(list)
    for r in train:
        copies[cleaned(r)].append(r)
    fold = {r["comment_id"]: min(c["comment_id"] for c in group) % 5 for group in copies.values() for r in group}
    margins = {}
    for k in range(5):
        weights = brute.fit([(cleaned(r), r["label"]) for r in train if fold[r["comment_id"]] != k])
        margins |= {r["comment_id"]: brute.margin(cleaned(r), weights) for r in train if fold[r["comment_id"]] == k}
    median = [statistics.median(margins[r["comment_id"]] for r in train if r["label"] == label) for label in (0, 1)]
    want = {}
    for r in train:
        margin, other = margins[r["comment_id"]], median[1 - r["label"]]
        opposed = sum(c["label"] != r["label"] for c in copies[cleaned(r)])
        if opposed or (margin <= other if r["label"] else margin >= other):
            want[r["comment_id"]] = (r["free_text"], r["label_id"], pytest.approx(margin, abs=1e-6), pytest.approx(other, abs=1e-6), opposed)
    found = upkeep_jobs.find_suspect_labels(spark, small_tables).collect()
    assert want and {r[0]: tuple(r[1:]) for r in found} == want and len(found) == len(want)


def test_median_of_an_even_and_an_odd_number_with_ties(spark):
    rows = [(0, m) for m in (5.0, 1.0, 2.0, 2.0)] + [(1, m) for m in (7.0, 3.0, 3.0, 9.0, 8.0)]
    assert upkeep_jobs.median_margins(spark.createDataFrame(rows, "label int, margin double")) == {0: 2.0, 1: 7.0}
    assert upkeep_jobs.median_margins(spark.createDataFrame([(1, 1.0), (1, 4.0)], "label int, margin double")) == {0: None, 1: 2.5}


def test_messages_to_label(spark, small_tables, ws, corpus, messages):
    weights = {r["ngram"]: (0, 0, r["log_odds"]) for r in ws.primary.weights.collect()}
    known = {cleaned(r) for r in corpus}
    texts = defaultdict(list)
    for r in messages:
        if brute.clean(r["text"]) and brute.clean(r["text"]) not in known:
            texts[brute.clean(r["text"])].append(r["msg_id"])
    dev = ws.primary_scores.filter("split = 'dev'").collect()
    cut = min(r["margin"] for r in dev if r["p_toxic"] >= ws.threshold)
    near = {min(ids): abs(brute.margin(text, weights) + ws.primary.margin_offset - cut) for text, ids in texts.items()}
    found = upkeep_jobs.select_messages_to_label(spark, small_tables, 50).collect()
    assert len(found) == 50 and {r["cut_margin"] for r in found} == {cut}
    raw = {r["msg_id"]: r["text"] for r in messages}
    for r in found:
        assert r["text"] == raw[r["msg_id"]] and r["messages"] == len(texts[brute.clean(r["text"])])
        assert abs(r["margin"] - cut) == pytest.approx(near[r["msg_id"]], abs=1e-6)
    assert max(near[r["msg_id"]] for r in found) <= sorted(near.values())[49] + 1e-6


def test_traffic_drift_equals_brute_force(spark, small_tables, ws, model_dir, corpus, messages):
    model, threshold = store.load_model(spark, model_dir), store.load_threshold(spark, model_dir)
    weights = {r["ngram"]: (0, 0, round(r["log_odds"] * 2**32) / 2**32) for r in model.weights.collect()}
    days = defaultdict(list)
    for r in messages:
        days[datetime.datetime.fromtimestamp(r["at"], datetime.UTC).date()].append(brute.clean(r["text"]))
    days[None] = [cleaned(r) for r in corpus if r["split"] == "dev"]
    margins = {day: [brute.margin(text, weights) + model.margin_offset for text in texts] for day, texts in days.items()}
    found = {r["day"]: r for r in upkeep_jobs.monitor_traffic_drift(spark, small_tables, model_dir).collect()}
    assert set(found) == set(days)

    def gap(one, two):
        steps, a, b, widest = Counter(one), 0, 0, 0.0
        other = Counter(two)
        for x in sorted({*one, *two}):
            a, b = a + steps[x], b + other[x]
            widest = max(widest, abs(a / len(one) - b / len(two)))
        return widest

    for day, texts in days.items():
        grams = [g for text in texts for g in brute.doc_ngrams(text)]
        row = found[day]
        assert row["messages"] == len(texts)
        assert row["unknown_share"] == pytest.approx(sum(g not in weights for g in grams) / len(grams))
        assert row["blocked_share"] == pytest.approx(sum(brute.sigmoid(m) >= threshold for m in margins[day]) / len(texts), abs=2 / len(texts))
        assert row["margin_shift"] == pytest.approx(gap(margins[day], margins[None]), abs=1e-9)


def test_drift_needs_a_saved_model(spark, small_tables, tmp_path):
    with pytest.raises(store.ModelNotFound):
        upkeep_jobs.monitor_traffic_drift(spark, small_tables, str(tmp_path / "none"))
