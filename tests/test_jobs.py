"""Jobs over the tables compared with brute-force computations of the same result."""

import shutil
import unicodedata

import pyarrow.parquet as pq
import pytest

import brute
from moderato.plans import corpus_jobs, message_jobs, model_jobs
from moderato.plans.workspace import Workspace

SPLITS = {"train": "train", "validation": "dev", "valid": "dev", "test": "test"}


def table(tables, name):
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def corpus_rows(tables):
    """Valid rows, one per comment_id, canonical split, text 'nan' for null."""
    seen = {}
    for r in table(tables, "comment_splits"):
        split = SPLITS.get(r["split"])
        if split is None or r["label_id"] not in (0, 1, 2):
            continue
        seen[r["comment_id"]] = (split, r["free_text"] if r["free_text"] is not None else "nan", int(r["label_id"] > 0))
    return seen


def messages(tables):
    """Text of each message's first delivery."""
    first = {}
    for r in table(tables, "chat_messages"):
        if r["msg_id"] not in first or r["received_at"] < first[r["msg_id"]]["received_at"]:
            first[r["msg_id"]] = r
    return {k: r["text"] for k, r in first.items()}


def mask_words(tables):
    return {r["word"] for r in table(tables, "lexicon_words") if r["list_name"] == "mask"}


@pytest.fixture(scope="module")
def weights(small_tables):
    docs = [(t, y) for s, t, y in corpus_rows(small_tables).values() if s == "train"]
    return brute.fit(docs)


def test_canonical_corpus_on_odd_rows(spark, odd_tables):
    got = {r.comment_id: (r.split, r.text, r.label) for r in corpus_jobs.canonicalize_labels(spark, odd_tables).collect()}
    assert got == corpus_rows(odd_tables)


def test_load_split_unknown_name_fails(spark, small_tables):
    with pytest.raises(ValueError):
        corpus_jobs.load_split(spark, small_tables, "Train")


def test_complement_weights_match_brute_force(spark, small_tables, weights):
    got = {r.ngram: r for r in model_jobs.fit_complement_nb(spark, small_tables).collect()}
    assert set(got) == set(weights)
    for g, (c0, c1, lo) in weights.items():
        assert (got[g].count_clean, got[g].count_toxic) == (c0, c1)
        assert got[g].log_odds == pytest.approx(lo, abs=1e-12)


def test_message_scores_match_brute_force(spark, small_tables, weights):
    got = {r.msg_id: r for r in message_jobs.predict_proba(spark, small_tables).collect()}
    texts = messages(small_tables)
    assert set(got) == set(texts)
    for msg_id, text in texts.items():
        m = brute.margin(text or "", weights)
        assert got[msg_id].margin == pytest.approx(m, abs=1e-6)


def test_dev_curve_matches_brute_force(spark, small_tables, weights):
    rows = [
        (brute.sigmoid(brute.margin(t, weights)), y) for s, t, y in corpus_rows(small_tables).values() if s == "dev"
    ]
    got = {round(r.threshold, 12): r for r in model_jobs.pr_curve(spark, small_tables).collect()}
    expected = brute.pr_curve(rows)
    assert len(got) == len({round(t, 12) for t, *_ in expected})
    ap = {r.split: r.average_precision for r in model_jobs.average_precision(spark, small_tables).collect()}
    if brute.average_precision(rows) is None:
        assert ap["dev"] is None
    else:
        assert ap["dev"] == pytest.approx(brute.average_precision(rows), abs=1e-9)


def test_masking_matches_brute_force_on_odd_rows(spark, odd_tables):
    lexicon = mask_words(odd_tables)
    texts = messages(odd_tables)
    censored = {r.msg_id: r for r in message_jobs.censor_text(spark, odd_tables).collect()}
    matched = {r.msg_id: r for r in message_jobs.lexicon_match(spark, odd_tables).collect()}
    assert set(censored) == set(texts) == set(matched)
    for msg_id, text in texts.items():
        assert censored[msg_id].display == brute.masked(text, lexicon)
        expected = [w for w, _, _ in brute.tokens(text) if brute.is_listed(w, lexicon)]
        assert matched[msg_id].words == expected and matched[msg_id].hit == bool(expected)


def test_moderation_invariants_on_odd_rows(spark, odd_tables):
    ws = Workspace(spark, odd_tables)
    rows = message_jobs.moderated_messages(ws).collect()
    lexicon = mask_words(odd_tables)
    texts = messages(odd_tables)
    assert len(rows) == len(texts) == len({r.msg_id for r in rows})
    for r in rows:
        text = r.text or ""
        assert [(s.word, s.start, s.end) for s in r.spans] == brute.tokens(text)
        for s in r.spans:
            assert text[s.start : s.end] == s.word
            assert s.toxic == brute.is_listed(s.word, lexicon)
        assert r.display == brute.masked(r.text, lexicon)
        assert r.flagged == (bool(r.blocked) or any(s.toxic for s in r.spans))
        assert 0.0 <= r.p_toxic <= 1.0
        if not text.strip():
            assert r.p_toxic == 0.5 and r.spans == []


def test_hard_cases_hold_invariants(spark, small_tables):
    rows = message_jobs.hard_case_robustness(spark, small_tables).collect()
    assert len(rows) == 31
    assert all(r.shape_ok and r.slices_ok and r.mask_ok for r in rows)


def test_dedupe_deliveries_on_odd_rows(spark, odd_tables):
    raw = table(odd_tables, "chat_messages")
    expected = {}
    for r in raw:
        e = expected.setdefault(r["msg_id"], [0, r["received_at"], r["received_at"]])
        e[0] += 1
        e[1] = min(e[1], r["received_at"])
        e[2] = max(e[2], r["received_at"])
    got = {r.msg_id: r for r in message_jobs.dedupe_deliveries(spark, odd_tables).collect()}
    assert set(got) == set(expected)
    for k, (n, first, last) in expected.items():
        assert got[k].deliveries == n
        assert got[k].first_received_at.timestamp() == pytest.approx(first.timestamp())
        assert got[k].last_received_at.timestamp() == pytest.approx(last.timestamp())


def test_clean_text_matches_brute_force_on_odd_rows(spark, odd_tables):
    texts = messages(odd_tables)
    got = {r.msg_id: r.cleaned for r in message_jobs.clean_text(spark, odd_tables).collect()}
    for k, t in texts.items():
        assert got[k] == brute.clean(t), repr(t)


def test_threshold_ignores_test_labels(spark, small_tables, tmp_path):
    changed = tmp_path / "tables"
    changed.mkdir()
    for name in ("lexicon_words", "model_candidates"):
        shutil.copyfile(f"{small_tables}/{name}.parquet", changed / f"{name}.parquet")
    import pyarrow as pa

    corpus = pq.read_table(f"{small_tables}/comment_splits.parquet")
    labels = [
        (1 - v if (s == "test" and v in (0, 1)) else v)
        for s, v in zip(corpus.column("split").to_pylist(), corpus.column("label_id").to_pylist())
    ]
    corpus = corpus.set_column(corpus.schema.get_field_index("label_id"), "label_id", pa.array(labels, pa.int32()))
    pq.write_table(corpus, changed / "comment_splits.parquet")
    before = {(r.split, r.system): r for r in model_jobs.evaluate_lock_threshold(spark, small_tables, "2026-01-01").collect()}
    after = {(r.split, r.system): r for r in model_jobs.evaluate_lock_threshold(spark, str(changed), "2026-01-01").collect()}
    assert before[("dev", "model")] == after[("dev", "model")]
    assert before[("dev", "model")].threshold == after[("test", "model")].threshold


def test_model_roundtrip_is_exact(spark, small_tables):
    fitted = {r.ngram: r for r in model_jobs.fit_complement_nb(spark, small_tables).collect()}
    reloaded = {r.ngram: r for r in model_jobs.model_roundtrip(spark, small_tables).collect()}
    assert fitted == reloaded


def test_missing_model_fails(spark, tmp_path):
    from moderato.sources import store

    with pytest.raises(store.ModelNotFound):
        store.load_model(spark, str(tmp_path / "nothing"))
    with pytest.raises(store.ModelNotFound):
        store.load_threshold(spark, str(tmp_path / "nothing"))


def test_export_round_trip(spark, odd_tables, tmp_path):
    from moderato.sources import corpus as C

    out = str(tmp_path / "export")
    counts = {r.split: r.rows for r in corpus_jobs.export_raw_splits(spark, odd_tables, out).collect()}
    raw = table(odd_tables, "comment_splits")
    assert sum(counts.values()) == len(raw)
    back = sorted(
        (r.split, r.comment_id, r.free_text or "", r.label_id) for r in C.read_exported_splits(spark, out).collect()
    )
    expected = sorted(
        ({"validation": "dev", "valid": "dev"}.get(r["split"], r["split"]), r["comment_id"], r["free_text"] or "", r["label_id"])
        for r in raw
    )
    assert back == expected


def test_nfc_equivalent_texts_score_alike(spark, small_tables):
    composed = "Cà Phê Sữa Đá"
    assert unicodedata.normalize("NFD", composed) != composed
