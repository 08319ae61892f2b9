"""More jobs compared with brute-force computations over the small tables."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import brute
from moderato.plans import corpus_jobs, message_jobs, model_jobs
from moderato.plans import training as TR
from test_jobs import corpus_rows, mask_words, messages, table


@pytest.fixture(scope="module")
def first_rows(small_tables):
    first = {}
    for r in table(small_tables, "chat_messages"):
        if r["msg_id"] not in first or r["received_at"] < first[r["msg_id"]]["received_at"]:
            first[r["msg_id"]] = r
    return first


def test_vocabulary_counts(spark, small_tables):
    occ, docs = Counter(), Counter()
    for split, text, _ in corpus_rows(small_tables).values():
        if split == "train":
            grams = brute.doc_ngrams(brute.clean(text))
            occ.update(grams)
            docs.update(set(grams))
    got = {r.ngram: (r.occurrences, r.docs) for r in model_jobs.fit_vocabulary(spark, small_tables).collect()}
    assert got == {g: (occ[g], docs[g]) for g in occ}


def test_message_ngram_counts(spark, small_tables):
    expected = {}
    for msg_id, text in messages(small_tables).items():
        for g, n in Counter(brute.doc_ngrams(brute.clean(text))).items():
            expected[(msg_id, g)] = n
    got = {(r.msg_id, r.ngram): r.n for r in message_jobs.char_ngrams(spark, small_tables).collect()}
    assert got == expected


def test_top_ngrams_by_class(spark, small_tables):
    raw = {}
    for r in table(small_tables, "comment_splits"):
        split = {"validation": "dev", "valid": "dev"}.get(r["split"], r["split"])
        if split == "train" and r["label_id"] in (0, 1, 2):
            raw[r["comment_id"]] = (r["free_text"] if r["free_text"] is not None else "nan", int(r["label_id"] > 0))
    expected = []
    for label in (0, 1):
        occ, docs = Counter(), Counter()
        for text, y in raw.values():
            if y != label:
                continue
            grams = [g for w in text.lower().split() for g in brute.word_ngrams(w)]
            occ.update(grams)
            docs.update(set(grams))
        ranked = sorted((g for g in occ if docs[g] >= 5), key=lambda g: (-occ[g], g))[:20]
        expected += [(label, i + 1, g, occ[g], docs[g]) for i, g in enumerate(ranked)]
    got = sorted((r.label, r.rank, r.ngram, r["count"], r.docs) for r in corpus_jobs.top_ngrams_by_class(spark, small_tables).collect())
    assert got == sorted(expected)


def test_heavy_hitters(spark, small_tables):
    counts = Counter()
    for text in messages(small_tables).values():
        counts.update(brute.doc_ngrams(brute.clean(text)))
    total = sum(counts.values())
    got = {r.ngram: r.count_est for r in message_jobs.approx_top_ngrams(spark, small_tables).collect()}
    for g, n in counts.items():
        if n > 0.001 * total:
            assert g in got
        if n < 0.0005 * total:
            assert g not in got
    for g, est in got.items():
        assert abs(est - counts[g]) <= 0.0005 * total


def test_vocabulary_size_is_exact_for_small_rooms(spark, small_tables, first_rows):
    per_room = defaultdict(set)
    msgs = defaultdict(set)
    for k, r in first_rows.items():
        grams = set(brute.doc_ngrams(brute.clean(r["text"])))
        per_room[r["room_id"]] |= grams
        per_room[None] |= grams
        msgs[r["room_id"]].add(k)
        msgs[None].add(k)
    got = {r.room_id: r for r in message_jobs.approx_vocabulary_size(spark, small_tables).collect()}
    assert set(got) == set(per_room)
    for room, grams in per_room.items():
        exact = len(grams)
        if exact < 1000:
            assert got[room].distinct_ngrams_est == exact
        else:
            assert abs(got[room].distinct_ngrams_est - exact) <= 0.05 * exact
        assert got[room].messages == len(msgs[room])


def test_length_quantiles_rank_error(spark, small_tables, first_rows):
    lengths = defaultdict(list)
    for r in first_rows.values():
        if r["text"] is not None:
            lengths[r["room_id"]].append(len(r["text"]))
    for r in message_jobs.approx_length_quantiles(spark, small_tables).collect():
        values = sorted(lengths[r.room_id])
        n = len(values)
        assert r.messages == n
        below = sum(1 for v in values if v < r.n_chars_q)
        at_most = sum(1 for v in values if v <= r.n_chars_q)
        target = r.p * n
        assert below - 0.01 * n - 1 <= target <= at_most + 0.01 * n + 1


def test_lexicon_hit_counts(spark, small_tables, first_rows):
    lexicon = mask_words(small_tables)
    tokens, msgs, rooms = Counter(), defaultdict(set), defaultdict(set)
    for k, r in first_rows.items():
        for word, _, _ in brute.tokens(r["text"]):
            forms = {"".join(ch for ch in piece if ch in brute._ALPHABET) for piece in brute.clean(word).split()}
            for w in forms & lexicon:
                tokens[w] += 1
                msgs[w].add(k)
                rooms[w].add(r["room_id"])
    got = {r.word: (r.tokens, r.messages, r.rooms) for r in message_jobs.lexicon_hit_counts(spark, small_tables).collect()}
    assert got == {w: (tokens[w], len(msgs[w]), len(rooms[w])) for w in lexicon}


def test_seed_weights(spark, small_tables):
    seeds = {r["word"] for r in table(small_tables, "lexicon_words") if r["list_name"] == "seed"}
    expected = {g for s in seeds for g in brute.doc_ngrams(brute.clean(s))}
    got = {r.ngram: r.weight for r in model_jobs.seed_weights(spark, small_tables).collect()}
    assert set(got) == expected and set(got.values()) == {1.0}


def test_word_scores(spark, small_tables):
    docs = [(t, y) for s, t, y in corpus_rows(small_tables).values() if s == "train"]
    weights = brute.fit(docs)
    rows = message_jobs.word_scores(spark, small_tables).collect()
    got = {r.word: r.score for r in rows}
    expected = Counter(w for t in messages(small_tables).values() for w in {w for w, _, _ in brute.tokens(t)})
    assert {r.word: r.messages for r in rows} == expected
    for w in list(expected)[:500]:
        assert got[w] == pytest.approx(brute.margin(w, weights), abs=1e-6)


def test_flag_reasons_order(spark, odd_tables):
    from moderato.plans.workspace import Workspace

    moderated = {r.msg_id: r for r in message_jobs.moderated_messages(Workspace(spark, odd_tables)).collect()}
    reasons = defaultdict(list)
    for r in message_jobs.flag_reasons(spark, odd_tables).collect():
        reasons[r.msg_id].append(r)
    assert set(reasons) == {k for k, m in moderated.items() if m.flagged}
    for k, rows in reasons.items():
        rows.sort(key=lambda r: r.rank)
        toxic = [(i, s) for i, s in enumerate(moderated[k].spans) if s.toxic]
        if not toxic:
            assert [(r.rank, r.reason, r.word) for r in rows] == [(1, "classifier_only", None)]
        else:
            order = sorted(toxic, key=lambda t: (-t[1].score, t[0]))
            assert [r.word for r in rows] == [s.word for _, s in order]
            assert [r.rank for r in rows] == list(range(1, len(order) + 1))
            assert all(r.reason == "lexicon" for r in rows)


def test_select_rule_example():
    cands = list(TR.DEFAULT_CANDIDATES)
    chosen = TR.select_primary(
        [{"candidate": "complement_nb", "pr_auc": 0.6097}, {"candidate": "multinomial_nb", "pr_auc": 0.6111}], cands
    )
    assert chosen["primary"] == "complement_nb" and chosen["tie_broken"] and chosen["leader"] == "multinomial_nb"
    chosen = TR.select_primary(
        [{"candidate": "complement_nb", "pr_auc": 0.5}, {"candidate": "multinomial_nb", "pr_auc": 0.6111}], cands
    )
    assert chosen["primary"] == "multinomial_nb" and not chosen["tie_broken"]
    chosen = TR.select_primary(
        [{"candidate": "complement_nb", "pr_auc": 0.6}, {"candidate": "multinomial_nb", "pr_auc": 0.6}], cands
    )
    assert chosen["leader"] == "complement_nb" and not chosen["tie_broken"]


def test_policy_and_masking_audit(spark, small_tables):
    from moderato.plans.workspace import Workspace

    ws = Workspace(spark, small_tables)
    t = ws.threshold
    lexicon = mask_words(small_tables)
    docs = [(tx, y) for s, tx, y in corpus_rows(small_tables).values() if s == "train"]
    weights = brute.fit(docs)
    dev = {}
    for r in table(small_tables, "comment_splits"):
        split = {"validation": "dev", "valid": "dev"}.get(r["split"], r["split"])
        if split == "dev" and r["label_id"] in (0, 1, 2):
            dev[r["comment_id"]] = (r["free_text"], int(r["label_id"] > 0))
    pos = sum(1 for _, y in dev.values() if y == 1)
    neg = len(dev) - pos
    # The threshold is one of the model's own scores, so the classifier flag uses
    # those scores (their margins are checked against brute force elsewhere).
    scores = {r.comment_id: r.p_toxic for r in model_jobs.block_corpus_documents(spark, small_tables).collect()}
    flags = {}
    for k, (text, y) in dev.items():
        assert scores[k] == pytest.approx(brute.sigmoid(brute.margin(text if text is not None else "nan", weights)), abs=1e-9)
        clf = t is not None and scores[k] >= t
        lex = any(brute.is_listed(w, lexicon) for w, _, _ in brute.tokens(text or ""))
        flags[k] = (y, clf, lex, clf or lex)
    got = {r.policy: r for r in corpus_jobs.policy_comparison(spark, small_tables).collect()}
    for i, name in enumerate(("classifier", "lexicon", "hybrid"), start=1):
        flagged = [f for f in flags.values() if f[i]]
        assert got[name].flagged == len(flagged)
        assert got[name].recall == pytest.approx(sum(1 for f in flagged if f[0] == 1) / pos if pos else 0.0)
        assert got[name].clean_flag_rate == pytest.approx(sum(1 for f in flagged if f[0] == 0) / neg if neg else 0.0)
        assert got[name].extra_catches == sum(1 for f in flagged if f[0] == 1 and not f[1])

    audit = {r.rule: r for r in corpus_jobs.masking_audit(spark, small_tables).collect()}
    rules = {"cutoff_4.0": lambda w: brute.margin(w, weights) >= 4.0, "cutoff_5.0": lambda w: brute.margin(w, weights) >= 5.0,
             "lexicon": lambda w: brute.is_listed(w, lexicon)}
    for name, rule in rules.items():
        clean_tokens = masked = touched = caught = 0
        for text, y in dev.values():
            toks = [w for w, _, _ in brute.tokens(text or "")]
            hits = [w for w in toks if rule(w)]
            if y == 0:
                clean_tokens += len(toks)
                masked += len(hits)
                touched += bool(hits)
            else:
                caught += bool(hits)
        assert audit[name].clean_words_masked == pytest.approx(masked / clean_tokens if clean_tokens else 0.0)
        assert audit[name].clean_comments_touched == pytest.approx(touched / neg if neg else 0.0)
        assert audit[name].toxic_caught == pytest.approx(caught / pos if pos else 0.0)


def test_light_verdicts_equal_full_moderation(spark, odd_tables):
    from moderato.plans.workspace import Workspace

    ws = Workspace(spark, odd_tables)
    full = {r.msg_id: r for r in message_jobs.moderated_messages(ws).collect()}
    light = {r.msg_id: r for r in message_jobs.message_verdicts(ws).collect()}
    assert set(full) == set(light)
    for k, f in full.items():
        assert (light[k].p_toxic, light[k].blocked, light[k].flagged) == (f.p_toxic, f.blocked, f.flagged)
        assert light[k].lexicon_hit == any(s.toxic for s in f.spans)


def test_split_leakage(spark, odd_tables):
    per_text = defaultdict(Counter)
    for split, text, _ in corpus_rows(odd_tables).values():
        per_text[brute.clean(text)][split] += 1
    expected = {
        t: (sum(c.values()), c["train"], c["dev"], c["test"]) for t, c in per_text.items() if len(c) > 1
    }
    got = {r.cleaned: (r.comments, r.train, r.dev, r.test) for r in corpus_jobs.split_leakage(spark, odd_tables).collect()}
    assert got == expected


def test_evaluation_outputs_agree(spark, small_tables):
    rows = {(r.split, r.system): r for r in model_jobs.evaluate_lock_threshold(spark, small_tables, "2026-02-03").collect()}
    report = model_jobs.evaluation_report(spark, small_tables, "2026-02-03").first()
    best = model_jobs.best_f1_threshold(spark, small_tables).first()
    floor = model_jobs.precision_floor_threshold(spark, small_tables).first()
    record = model_jobs.threshold_roundtrip(spark, small_tables, "2026-02-03").first()

    assert report.operating_threshold == rows[("dev", "model")].threshold == best.threshold == record.operating_threshold
    assert record.selection_rule == "max F1 on the toxic class, selected on dev only" and record.date == "2026-02-03"
    assert report.threshold_selection_rule == "max F1 on the toxic (positive) class, dev only"
    assert report.precision_floor_candidate.asDict() == floor.asDict()
    for split in ("dev", "test"):
        assert report.pr_auc[split] == rows[(split, "model")].pr_auc
        for system, field in (("model", "model_toxic_class"), ("majority_baseline", "majority_baseline_toxic_class")):
            got = report[field][split]
            row = rows[(split, system)]
            assert (got.precision, got.recall, got.f1) == (row.precision, row.recall, row.f1)
    t = report.operating_threshold
    assert report.audit == f"test evaluated once on 2026-02-03 at threshold={t:.6g}"

    fields = {(r.report, r.field): r.value for r in model_jobs.write_reports(spark, small_tables, "2026-02-03").collect()}
    assert fields[("metrics", "audit")] == f'"test evaluated once on 2026-02-03 at threshold={t:.6f}"'
    assert fields[("metrics", "precision_floor_candidate.floor")] == "0.8"
    assert fields[("comparison", "ngram_range")] == "[2,4]" and fields[("comparison", "date")] == '"2026-02-03"'
    compared = {r.candidate: r for r in model_jobs.train_select_model(spark, small_tables).collect()}
    for name, row in compared.items():
        assert float(fields[("comparison", f"results.{name}.pr_auc")]) == row.pr_auc
        assert float(fields[("comparison", f"results.{name}.f1_toxic_at_0.5")]) == row.f1_at_half
        assert row.is_primary == (fields[("comparison", "primary_model")] == f'"{name}"')
    assert sum(r.is_leader for r in compared.values()) == sum(r.is_primary for r in compared.values()) == 1


def test_report_follows_the_complement_model(spark, small_tables, tmp_path):
    # Another candidate wins here; the report's own threshold and areas stay those of the complement model.
    for name in ("comment_splits", "model_candidates"):
        table = spark.read.parquet(f"{small_tables}/{name}.parquet")
        if name == "model_candidates":
            table = table.filter("variant = 'multinomial'").withColumn("preferred", F.lit(True))
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    report = model_jobs.evaluation_report(spark, str(tmp_path), "2026-02-03").first()
    areas = {r.split: r.average_precision for r in model_jobs.average_precision(spark, small_tables).collect()}
    assert report.operating_threshold == model_jobs.best_f1_threshold(spark, small_tables).first().threshold
    assert report.pr_auc.asDict() == areas
    scores = {r.split: r for r in model_jobs.toxic_class_scores(spark, str(tmp_path)).collect()}
    for split, row in scores.items():
        assert report.model_toxic_class[split].asDict() == {k: row[k] for k in ("precision", "recall", "f1")}


def test_audit_line_shows_six_digits(spark):
    scored = [(split, system, 0.5, 0.5, 0.5, 0.5) for split in ("dev", "test") for system in ("model", "majority_baseline")]
    rows = spark.createDataFrame(scored, "split string, system string, pr_auc double, precision double, recall double, f1 double")
    curve = spark.createDataFrame([(0.5, 0.9, 0.5)], "threshold double, precision double, recall double")
    shown = {t: model_jobs.metrics_report(rows, t, curve, "2026-02-03", ".6g").first().audit.split("=")[1] for t in (0.5, 1.5e-07, 0.98540870128)}
    assert shown == {0.5: "0.5", 1.5e-07: "1.5e-07", 0.98540870128: "0.985409"}


def test_validate_split_reports_three_rows(spark):
    from moderato.sources.corpus import validate_splits

    rows = [(1, "train", "a", 0), (1, "train", "a", 0), (2, "valid", None, 9), (3, "validation", "b", -1), (4, "dev?", "c", 5), (5, "valid", "d", None)]
    raw = spark.createDataFrame(rows, "comment_id long, split string, free_text string, label_id int")
    assert sorted(tuple(r) for r in validate_splits(raw).collect()) == [
        ("dev", 3, 1, 2, [-1, 9], 1, False),
        ("test", 0, 0, 0, [], 0, False),
        ("train", 2, 0, 0, [], 0, True),
    ]


def test_new_rows_are_seen_in_the_same_session(spark, small_tables, tmp_path):
    """A job called again after its table has grown covers the new rows."""
    import pyarrow.parquet as pq

    for name in ("comment_splits", "lexicon_words", "model_candidates"):
        pq.write_table(table_of(small_tables, name), tmp_path / f"{name}.parquet")
    chat = table_of(small_tables, "chat_messages")
    (tmp_path / "chat_messages.parquet").mkdir()
    pq.write_table(chat.slice(0, 400), tmp_path / "chat_messages.parquet" / "a.parquet")
    jobs = (message_jobs.explain_verdicts, message_jobs.room_flag_rates)
    before = [job(spark, str(tmp_path)).count() for job in jobs]
    pq.write_table(chat.slice(400), tmp_path / "chat_messages.parquet" / "b.parquet")
    assert message_jobs.explain_verdicts(spark, str(tmp_path)).count() == len(set(chat["msg_id"].to_pylist())) > before[0]
    assert message_jobs.room_flag_rates(spark, str(tmp_path)).agg({"messages": "sum"}).first()[0] == len(set(chat["msg_id"].to_pylist()))


def table_of(folder, name):
    import pyarrow.parquet as pq

    return pq.read_table(f"{folder}/{name}.parquet")
