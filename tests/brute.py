"""Straightforward single-machine versions of the moderation semantics.

Used only by the tests as a second, independent computation: plain Python
loops over plain lists, no Spark.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter

WS_CHARS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
_URL = re.compile(r"(?:https?://|www\.)\S+", re.IGNORECASE)
_TAG = re.compile(r"<[^>]+>")
_EMOJI = re.compile(
    "[\U0001F300-\U0001F5FF\U0001F600-\U0001F64F\U0001F680-\U0001F6FF\U0001F700-\U0001F77F"
    "\U0001F900-\U0001F9FF\U0001FA70-\U0001FAFF\u2600-\u26FF\u2700-\u27BF\U0001F1E6-\U0001F1FF"
    "\u200D\uFE00-\uFE0F]"
)
_REPEAT = re.compile(r"(.)\1{2,}", re.DOTALL)
_WS = re.compile(r"\s+")
_ALPHABET = set(
    "0123456789abcdefghijklmnopqrstuvwxyz"
    "àáảãạăắằẳẵặâấầẩẫậèéẻẽẹêếềểễệìíỉĩịòóỏõọôốồổỗộơớờởỡợùúủũụưứừửữựỳýỷỹỵđ"
)


def clean(text):
    if not text:
        return ""
    t = unicodedata.normalize("NFC", text).lower()
    t = _URL.sub(" ", t)
    t = _TAG.sub(" ", t)
    t = _EMOJI.sub(" ", t)
    t = _REPEAT.sub(r"\1", t)
    return _WS.sub(" ", t).strip()


def word_ngrams(word, n_min=2, n_max=4):
    p = " " + word + " "
    out = []
    for k in range(n_min, n_max + 1):
        if k > len(p):
            continue
        out.extend(p[i : i + k] for i in range(len(p) - k + 1))
    return out


def doc_ngrams(cleaned, n_min=2, n_max=4):
    out = []
    for w in cleaned.split(" "):
        if w:
            out.extend(word_ngrams(w, n_min, n_max))
    return out


def fit(docs, alpha=1.0):
    """docs: list of (text, label). Returns {ngram: (c0, c1, log_odds)}."""
    counts = [Counter(), Counter()]
    for text, label in docs:
        counts[label].update(doc_ngrams(clean(text)))
    vocab = set(counts[0]) | set(counts[1])
    v = len(vocab)
    t0, t1 = sum(counts[0].values()), sum(counts[1].values())
    out = {}
    for g in vocab:
        th0 = math.log((counts[0][g] + alpha) / (t0 + alpha * v))
        th1 = math.log((counts[1][g] + alpha) / (t1 + alpha * v))
        out[g] = (counts[0][g], counts[1][g], th1 - th0)
    return out


def margin(text, weights):
    return sum(weights[g][2] for g in doc_ngrams(clean(text)) if g in weights)


def sigmoid(m):
    return 1.0 / (1.0 + math.exp(-m))


def pr_curve(rows):
    """rows: list of (score, label). Returns list of (t, tp, fp, precision, recall, f1)."""
    pos = sum(1 for _, y in rows if y == 1)
    out = []
    for t in sorted({s for s, _ in rows}):
        tp = sum(1 for s, y in rows if s >= t and y == 1)
        fp = sum(1 for s, y in rows if s >= t and y == 0)
        p = tp / (tp + fp)
        r = tp / pos if pos else 0.0
        out.append((t, tp, fp, p, r, 2 * p * r / (p + r + 1e-9)))
    return out


def average_precision(rows):
    pos = sum(1 for _, y in rows if y == 1)
    if not pos:
        return None
    curve = {t: p for t, _, _, p, _, _ in pr_curve(rows)}
    at = Counter(s for s, y in rows if y == 1)
    return sum(at[t] / pos * curve[t] for t in at)


def tokens(text):
    return [(m.group(), m.start(), m.end()) for m in re.finditer(r"\S+", text or "")]


def lexicon_forms(token):
    """The cleaned pieces of a token, reduced to letters that lexicon words have."""
    return {"".join(filter(_ALPHABET.__contains__, piece)) for piece in clean(token).split()}


def is_listed(token, lexicon):
    return not lexicon_forms(token).isdisjoint(lexicon)


def masked(text, lexicon):
    """The text with every listed token masked and all else, white space too, as it was."""
    return re.sub(r"\S+", lambda m: "***" if is_listed(m[0], lexicon) else m[0], text or "")
