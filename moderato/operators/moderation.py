"""Lexicon masking, word-level explanation and moderation of messages.

A message's text is split into alternating white-space and token pieces. The
same split of its NFC form lines up piece for piece (NFC never merges or splits
across white space), so tokens are cleaned from the NFC pieces while masks and
offsets refer to the original text, which is kept byte for byte.

Masking depends only on the lexicon and the verdict only on the classifier; a
message is flagged when either fires. All of this is row-local except scoring,
which joins words to the model's weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moderato.functions.text import (
    NOT_LEXICON_ALPHABET_OR_SPACE,
    clean_after_nfc,
    clean_text,
    guard,
    is_whitespace_piece,
    lexicon_form,
    lexicon_forms,
    nfc,
    pieces,
    token_starts,
    whitespace_tokens,
    words,
)
from moderato.operators import naive_bayes as nb
from moderato.session import attach, cut_lineage

MASK = "***"
HIGHLIGHT_OPEN = '<span style="background: rgba(214, 39, 40, 0.85); border-radius: 4px; padding: 1px 3px;">'
HIGHLIGHT_CLOSE = "</span>"
HTML_OPEN = '<div style="line-height: 2.1; font-size: 1rem; word-break: break-word;">'
HTML_CLOSE = "</div>"

SPAN_TYPE = "array<struct<word:string,start:int,end:int,score:double,toxic:boolean>>"


def lexicon_words(lexicon: DataFrame, list_name: str = "mask") -> list[str]:
    """Distinct words of one list, compared exactly as stored.

    The lexicon is a hand-kept table that does not grow with the messages.
    """
    chosen = lexicon.filter(F.col("list_name") == list_name).select("word").distinct()
    return sorted(r["word"] for r in chosen.collect())


def in_lexicon(form: Column, lexicon: list[str]) -> Column:
    return form.isin(*lexicon) if lexicon else F.lit(False)


def token_matches(nfc_token: Column, lexicon: list[str]) -> Column:
    """True when any stripped piece of clean(token) is a lexicon word."""
    return F.exists(lexicon_forms(nfc_token), lambda f: in_lexicon(f, lexicon))


def with_nfc(messages: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``nfc_text``, the NFC form of the text ('' for null)."""
    return messages.withColumn("nfc_text", nfc(guard(F.col(text_col))))


def piece_pairs(text_col: str) -> Column:
    """Array of (orig, norm) piece pairs of the original and NFC text."""
    return F.arrays_zip(pieces(F.col(text_col)).alias("orig"), pieces(F.col("nfc_text")).alias("norm"))


def _is_hit(pair: Column, lexicon: list[str]) -> Column:
    return ~is_whitespace_piece(pair["orig"]) & token_matches(pair["norm"], lexicon)


def may_match(nfc_text: Column, lexicon: list[str], cleaned: Column | None = None) -> Column:
    """False only for texts of which no token matches, told from one cleaning of the whole text.

    The words of a cleaned text are those of its cleaned tokens, except where a tag spans
    white space. Most texts hold no listed word, so few need their tokens cleaned one by one.
    ``cleaned`` is the cleaned text, where it is known already.
    """
    cleaned = clean_after_nfc(nfc_text) if cleaned is None else cleaned
    forms = F.split(F.regexp_replace(cleaned, NOT_LEXICON_ALPHABET_OR_SPACE, ""), " ")
    has_tag = nfc_text.contains("<") & nfc_text.contains(">")
    return has_tag | F.exists(forms, lambda form: in_lexicon(form, lexicon))


def censor(messages: DataFrame, lexicon: list[str], text_col: str = "text") -> DataFrame:
    """Add ``display`` (matching tokens replaced by the mask) and ``masked`` (their number).

    Needs ``nfc_text``. Without a match the display is the text itself; null gives ''.
    """
    checked = F.transform(piece_pairs(text_col), lambda p: F.struct(p["orig"].alias("orig"), _is_hit(p, lexicon).alias("hit")))
    flagged = messages.withColumn("_pieces", F.when(may_match(F.col("nfc_text"), lexicon), checked))
    replaced = F.transform("_pieces", lambda p: F.when(p["hit"], F.lit(MASK)).otherwise(p["orig"]))
    masked = F.when(F.col("_pieces").isNull(), 0).otherwise(F.size(F.filter("_pieces", lambda p: p["hit"])))
    return (
        flagged.withColumn("masked", masked)
        .withColumn(
            "display",
            F.when(F.col("masked") == 0, guard(F.col(text_col))).otherwise(F.array_join(replaced, "")),
        )
        .drop("_pieces")
    )


def lexicon_match(messages: DataFrame, lexicon: list[str], text_col: str = "text") -> DataFrame:
    """Add ``hit``, ``hits`` and ``words`` (matching original tokens in text order). Needs ``nfc_text``."""
    pairs = piece_pairs(text_col)
    matched = F.transform(F.filter(pairs, lambda p: _is_hit(p, lexicon)), lambda p: p["orig"])
    none = F.array().cast("array<string>")
    return (
        messages.withColumn("words", F.when(may_match(F.col("nfc_text"), lexicon), matched).otherwise(none))
        .withColumn("hits", F.size("words"))
        .withColumn("hit", F.col("hits") > 0)
    )


def cleaned_and_matched(messages: DataFrame, lexicon: list[str], keep: list[str], text_col: str = "text") -> DataFrame:
    """``keep``, the ``cleaned`` text and ``hit`` (any token matches) of every message, written once.

    Each text is cleaned once for both, and is not needed afterwards.
    """
    cleaned = with_nfc(messages, text_col).withColumn("cleaned", clean_after_nfc(F.col("nfc_text")))
    hit = F.exists(piece_pairs(text_col), lambda p: _is_hit(p, lexicon))
    may_hit = may_match(F.col("nfc_text"), lexicon, F.col("cleaned"))
    return cut_lineage(cleaned.select(*keep, "cleaned", F.when(may_hit, hit).otherwise(False).alias("hit")))


def html_escape(piece: Column) -> Column:
    """Escape '&' first, then '<', '>', '"' and "'"."""
    out = F.replace(piece, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    out = F.replace(out, F.lit('"'), F.lit("&quot;"))
    return F.replace(out, F.lit("'"), F.lit("&#x27;"))


def highlight_html(messages: DataFrame, lexicon: list[str], text_col: str = "text") -> DataFrame:
    """Add ``html``: escaped text with matching tokens wrapped in a highlight span. Needs ``nfc_text``."""
    pairs = piece_pairs(text_col)
    rendered = F.transform(
        pairs,
        lambda p: F.when(
            _is_hit(p, lexicon), F.concat(F.lit(HIGHLIGHT_OPEN), html_escape(p["orig"]), F.lit(HIGHLIGHT_CLOSE))
        ).otherwise(html_escape(p["orig"])),
    )
    return messages.withColumn("html", F.concat(F.lit(HTML_OPEN), F.array_join(rendered, ""), F.lit(HTML_CLOSE)))


def tokenize_spans(messages: DataFrame, id_col: str = "msg_id", text_col: str = "text") -> DataFrame:
    """(id, pos, word, start, end) for every whitespace token of every message."""
    pieces_df = piece_rows(with_nfc(messages, text_col), id_col, text_col)
    return pieces_df.filter("is_token").select(
        id_col,
        F.floor(F.col("ppos") / 2).cast("int").alias("pos"),
        F.col("orig").alias("word"),
        "start",
        (F.col("start") + F.length("orig")).cast("int").alias("end"),
    )


def piece_rows(base: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every white-space and token piece of every message.

    Columns: id, ppos (piece order), orig, norm (the NFC piece), is_token and
    start (code-point offset in the original text, a running sum of piece
    lengths in a window per message; the input is partitioned by message id, so
    the window needs no shuffle).
    """
    exploded = base.select(id_col, F.posexplode(piece_pairs(text_col)).alias("ppos", "piece"))
    before = Window.partitionBy(id_col).orderBy("ppos").rowsBetween(Window.unboundedPreceding, -1)
    return exploded.select(
        id_col,
        "ppos",
        F.col("piece.orig").alias("orig"),
        F.col("piece.norm").alias("norm"),
        (~is_whitespace_piece(F.col("piece.orig"))).alias("is_token"),
        F.coalesce(F.sum(F.length("piece.orig")).over(before), F.lit(0)).cast("int").alias("start"),
    )


def token_table(distinct_tokens: DataFrame, lexicon: list[str]) -> DataFrame:
    """``distinct_tokens`` with cleaned_words and toxic: each token is cleaned once."""
    cleaned = distinct_tokens.select("*", words(clean_text(F.col("token"))).alias("cleaned_words"))
    toxic = F.exists("cleaned_words", lambda w: in_lexicon(lexicon_form(w), lexicon))
    return cleaned.withColumn("toxic", toxic)


def _units_to_score(units: Column) -> Column:
    return units / F.lit(nb.WEIGHT_SCALE)


def masked_display(text_col: str, spans_col: str = "spans") -> Column:
    """The text with the tokens of its toxic spans masked and all else as typed."""

    def shown(piece: Column, i: Column) -> Column:
        # White space and tokens take turns, so every second piece is a token.
        span = F.get(spans_col, F.floor(i / 2).cast("int"))
        return F.when(~is_whitespace_piece(piece) & span["toxic"], F.lit(MASK)).otherwise(piece)

    masked = F.transform(pieces(F.col(text_col)), shown)
    return F.when(F.exists(spans_col, lambda s: s["toxic"]), F.array_join(masked, "")).otherwise(guard(F.col(text_col)))


def explain(
    messages: DataFrame,
    model: nb.NaiveBayesModel,
    threshold: float | None,
    lexicon: list[str],
    id_col: str = "msg_id",
    text_col: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Verdict, masked text and one scored span per original token, one row per message id.

    Output: id, kept columns, text, display, margin, p_toxic, blocked (p_toxic >=
    threshold; null without a threshold), flagged (blocked or any toxic span) and
    spans. A span's ``toxic`` is the lexicon match, never the sign of its score.

    Each distinct token is cleaned, matched and scored once (its words through
    one word-score table in which every distinct word is expanded once), and the
    results reach every occurrence through a broadcast join; with too many distinct
    tokens for that, only the frequent ones are broadcast. Texts are dealt by message
    before they are split, so that their tokens need no shuffle of their own, and only
    scores go through the joins: words and offsets come from the text at the end. The
    message margin is the sum of its tokens' scores, which equals the score of the
    whole cleaned text unless a tag can span white space; messages holding both '<'
    and '>' are therefore scored from their whole cleaned text instead.
    """
    keep = [c for c in (keep or []) if c not in (id_col, text_col)]
    base = cut_lineage(messages.select(id_col, text_col, *keep))
    has_tag = F.col(text_col).contains("<") & F.col(text_col).contains(">")

    # Distinct tokens are few next to token occurrences: clean, match and score
    # each once, then attach the results to every occurrence.
    used = base.select(F.explode(whitespace_tokens(F.col(text_col))).alias("token")).groupBy("token")
    distinct_tokens = cut_lineage(token_table(used.agg(F.count(F.lit(1)).alias("uses")), lexicon))
    doc_words = base.filter(has_tag).select(id_col, F.explode(words(clean_text(F.col(text_col)))).alias("word"))
    token_words = distinct_tokens.select("token", "uses", "toxic", F.explode("cleaned_words").alias("word"))
    # A word is looked up once for each distinct token and each place in a tagged text.
    units = nb.stored_word_units(token_words.select("word").union(doc_words.select("word")), model)
    wordless = distinct_tokens.filter(F.size("cleaned_words") == 0).select("token", "uses", "toxic", F.lit(0).cast("bigint").alias("units"))
    token_scores = cut_lineage(
        attach(token_words, units, "word", nb.MAX_BROADCAST_WORDS)
        .groupBy("token", "uses", "toxic")
        .agg(F.sum(F.coalesce(F.col("units"), F.lit(0))).alias("units"))
        .unionByName(wordless)
    )

    dealt = base.repartition(id_col)
    tokens = dealt.select(id_col, F.posexplode(whitespace_tokens(F.col(text_col))).alias("pos", "token"))
    doc_units = nb.summed_units(doc_words, units, id_col, "doc_units")
    assembled = attach(tokens, token_scores, "token", nb.MAX_BROADCAST_WORDS).groupBy(id_col).agg(
        F.array_sort(F.collect_list(F.struct("pos", "toxic", "units"))).alias("_scores"), F.sum("units").alias("token_units")
    )
    out = (
        dealt.join(assembled, id_col, "left")
        .join(doc_units, id_col, "left")
        .withColumn("_words", whitespace_tokens(F.col(text_col)))
        .withColumn("_starts", token_starts(F.col(text_col)))
    )

    def span(scored: Column) -> Column:
        word, start = F.get("_words", scored["pos"]), F.get("_starts", scored["pos"])
        return F.struct(
            word.alias("word"),
            start.alias("start"),
            (start + F.length(word)).cast("int").alias("end"),
            _units_to_score(scored["units"]).alias("score"),
            scored["toxic"].alias("toxic"),
        )

    units_sum = F.when(has_tag, F.coalesce(F.col("doc_units"), F.lit(0))).otherwise(F.coalesce(F.col("token_units"), F.lit(0)))
    margin = _units_to_score(units_sum) + F.lit(model.margin_offset)
    p_toxic = nb.probability(F.col("margin"))
    blocked = p_toxic >= F.lit(threshold) if threshold is not None else F.lit(None).cast("boolean")
    out = (
        out.withColumn("margin", margin)
        .withColumn("p_toxic", p_toxic)
        .withColumn("blocked", blocked)
        .withColumn("spans", F.coalesce(F.transform("_scores", span), F.array().cast(SPAN_TYPE)))
        # Masks and flags need no words or offsets, which are left out where no spans are asked for.
        .withColumn("display", masked_display(text_col, "_scores"))
    )
    flagged = F.coalesce(F.col("blocked"), F.lit(False)) | F.coalesce(F.exists("_scores", lambda s: s["toxic"]), F.lit(False))
    return out.withColumn("flagged", flagged).select(
        id_col, *keep, text_col, "display", "margin", "p_toxic", "blocked", "flagged", "spans"
    )


def flag_reasons(moderated: DataFrame, id_col: str = "msg_id") -> DataFrame:
    """Why each flagged message was flagged.

    One row per toxic span ranked by score descending (ties in text order) with
    reason 'lexicon' and the score rounded half-to-even to three decimals; a
    flagged message without toxic spans gets one 'classifier_only' row.
    """
    flagged = moderated.filter(F.col("flagged"))
    toxic = F.filter(
        F.transform("spans", lambda s, i: F.struct((-s["score"]).alias("k"), i.alias("i"), s["word"].alias("word"), s["score"].alias("score"))),
        lambda s: F.col("spans")[s["i"]]["toxic"],
    )
    ranked = F.array_sort(toxic)
    fallback = F.array(F.struct(F.lit(None).cast("double").alias("k"), F.lit(None).cast("int").alias("i"), F.lit(None).cast("string").alias("word"), F.lit(None).cast("double").alias("score")))
    return flagged.select(
        id_col,
        "p_toxic",
        F.size(toxic).alias("_n"),
        F.posexplode(F.when(F.size(toxic) > 0, ranked).otherwise(fallback)).alias("_r", "_s"),
    ).select(
        id_col,
        (F.col("_r") + 1).cast("int").alias("rank"),
        F.when(F.col("_n") > 0, F.lit("lexicon")).otherwise(F.lit("classifier_only")).alias("reason"),
        F.col("_s.word").alias("word"),
        F.bround(F.col("_s.score"), 3).alias("score"),
        "p_toxic",
    )
