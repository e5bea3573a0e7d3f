"""Finds and masks personal data: e-mail addresses, IP addresses, card numbers and phone numbers.

Patterns find the regular forms. A character-level model, a bidirectional LSTM whose labels are tied by
CRF transitions, adds forms that the patterns miss (a phone number without its plus, say). It is trained
in numpy on spans that the patterns label in the corpus itself, some of them rewritten into irregular
forms. The model reads overlapping windows around every digit and at sign of a text; each character takes
its label from the window in which it lies furthest inside.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import small_batches

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, number of the kind, end

_HINT = re.compile(r"[0-9@]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each at sign in turn, with all that may stand before it: long words without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and not _NOT_LOCAL.match(text, start - 1):
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            done = found.end()
            yield start, done
        at = text.find("@", at + 1)


def _luhn(digits: str) -> bool:
    total = sum(int(c) for c in digits[-1::-2])
    return (total + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(c)] for c in digits[-2::-2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the regular forms, leftmost and without overlaps within a kind."""
    spans = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() <= 37 and 14 <= len(digits := "".join(_DIGITS.findall(m[0]))) <= 19 and _luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_DIGITS.findall(m[0])) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


class Tagger:
    """Bidirectional LSTM over characters with a linear-chain CRF on top, in numpy."""

    LABELS = len(KINDS) + 1  # 0 is ordinary text

    def __init__(self, hidden: int = 16, width: int = 8, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        shape = {"chars": (128, width), "fwd": (width + hidden + 1, 4 * hidden), "bwd": (width + hidden + 1, 4 * hidden),
                 "out": (2 * hidden + 1, self.LABELS), "next": (self.LABELS, self.LABELS)}
        self.p = {k: rng.normal(0, 0.3 / np.sqrt(s[0]) if k != "chars" else 0.3, s) for k, s in shape.items()}
        for k in ("fwd", "bwd"):
            self.p[k][-1, hidden: 2 * hidden] = 1.0  # gates that start open keep early gradients alive

    @staticmethod
    def codes(text: str) -> np.ndarray:
        """Character classes: digits alike, ASCII as it is, all else one class."""
        c = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        return np.where((c >= 48) & (c < 58), 48, np.minimum(c, 127)).astype(np.int64)

    def _lstm(self, x: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, list]:
        n, steps, _ = x.shape
        h = c = np.zeros((n, self.hidden))
        one, out, tape = np.ones((n, 1)), np.empty((n, steps, self.hidden)), []
        for t in range(steps):
            z = np.concatenate([x[:, t], h, one], 1)
            a = z @ w
            gates = 1 / (1 + np.exp(-a[:, : 3 * self.hidden]))
            i, f, o = np.split(gates, 3, 1)
            g = np.tanh(a[:, 3 * self.hidden:])
            before, c = c, f * c + i * g
            tc = np.tanh(c)
            h = o * tc
            out[:, t] = h
            tape.append((z, i, f, o, g, before, tc))
        return out, tape

    def _lstm_back(self, dout: np.ndarray, tape: list, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n, steps, size = dout.shape
        dw, dx, dh, dc = np.zeros_like(w), np.empty((n, steps, w.shape[0] - size - 1)), 0.0, 0.0
        for t in reversed(range(steps)):
            z, i, f, o, g, before, tc = tape[t]
            dh = dh + dout[:, t]
            dc = dc + dh * o * (1 - tc**2)
            da = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * tc * o * (1 - o), dc * i * (1 - g**2)], 1)
            dw += z.T @ da
            dz = da @ w.T
            dx[:, t], dh, dc = dz[:, : dx.shape[2]], dz[:, dx.shape[2]: -1], dc * f
        return dw, dx

    def _scores(self, codes: np.ndarray):
        x = self.p["chars"][codes]
        a, ta = self._lstm(x, self.p["fwd"])
        b, tb = self._lstm(x[:, ::-1], self.p["bwd"])
        both = np.concatenate([a, b[:, ::-1], np.ones((*codes.shape, 1))], 2)
        return both @ self.p["out"], both, ta, tb

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the label sequences, and its gradients."""
        emit, both, ta, tb = self._scores(codes)
        n, steps, k = emit.shape
        link = self.p["next"]

        def lse(v, axis):
            top = v.max(axis, keepdims=True)
            return np.log(np.exp(v - top).sum(axis)) + top.squeeze(axis)

        alpha, beta = np.empty_like(emit), np.zeros_like(emit)
        alpha[:, 0] = emit[:, 0]
        for t in range(1, steps):
            alpha[:, t] = emit[:, t] + lse(alpha[:, t - 1, :, None] + link, 1)
        for t in reversed(range(steps - 1)):
            beta[:, t] = lse(link + (emit[:, t + 1] + beta[:, t + 1])[:, None, :], 2)
        total = lse(alpha[:, -1], 1)
        demit = np.exp(alpha + beta - total[:, None, None])
        pairs = np.exp(alpha[:, :-1, :, None] + link + (emit + beta)[:, 1:, None, :] - total[:, None, None, None]).sum((0, 1))
        np.subtract.at(pairs, (labels[:, :-1].ravel(), labels[:, 1:].ravel()), 1)
        rows, cols = np.arange(n)[:, None], np.arange(steps)
        gold = emit[rows, cols, labels].sum() + link[labels[:, :-1], labels[:, 1:]].sum()
        demit[rows, cols, labels] -= 1
        dboth = demit @ self.p["out"].T
        h = self.hidden
        dfwd, dx = self._lstm_back(dboth[:, :, :h], ta, self.p["fwd"])
        dbwd, dy = self._lstm_back(dboth[:, ::-1, h: 2 * h], tb, self.p["bwd"])
        dchars = np.zeros_like(self.p["chars"])
        np.add.at(dchars, codes, dx + dy[:, ::-1])
        grads = {"chars": dchars, "fwd": dfwd, "bwd": dbwd, "out": np.einsum("nti,ntk->ik", both, demit), "next": pairs}
        return float(total.sum() - gold) / n, {key: g / n for key, g in grads.items()}

    def fit(self, codes: np.ndarray, labels: np.ndarray, steps: int = 240, batch: int = 96, rate: float = 0.02,
            seed: int = 0) -> Tagger:
        rng = np.random.default_rng(seed)
        m, v = ({k: np.zeros_like(x) for k, x in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1 if len(codes) else 1):
            pick = rng.integers(0, len(codes), batch)
            _, grads = self.gradients(codes[pick], labels[pick])
            for k, g in grads.items():
                g = np.clip(g, -1, 1)
                m[k] = 0.9 * m[k] + 0.1 * g
                v[k] = 0.99 * v[k] + 0.01 * g**2
                self.p[k] -= rate * (1 - step / (steps + 1)) * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-6)
        return self

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The likeliest label sequence of each window."""
        emit = self._scores(codes)[0]
        best, back = emit[:, 0], []
        for t in range(1, emit.shape[1]):
            step = best[:, :, None] + self.p["next"]
            back.append(step.argmax(1))
            best = step.max(1) + emit[:, t]
        out = [best.argmax(1)]
        for b in reversed(back):
            out.append(np.take_along_axis(b, out[-1][:, None], 1)[:, 0])
        return np.stack(out[::-1], 1)


WINDOW, STRIDE, MARGIN = 64, 32, 32


def model_spans(texts: list[str], known: list[list[Span]], tagger: Tagger) -> list[list[Span]]:
    """Spans that the model adds: at least seven digits, or an address with an at sign, that touch no known
    span. A text is read in overlapping windows around its digits and at signs, however long it is."""
    codes, places = [], []
    for row, text in enumerate(texts):
        last = -1
        for m in _HINT.finditer(text):
            if m.start() < last:
                continue
            for at in range(max(0, m.start() - MARGIN, last - STRIDE), m.start() + 1, STRIDE):
                codes.append(np.pad(own := Tagger.codes(text[at: at + WINDOW]), (0, WINDOW - len(own)), constant_values=32))
                places.append((row, at))
                last = at + WINDOW - STRIDE // 2
    labels: list[dict[int, tuple[int, int]]] = [{} for _ in texts]
    for i in range(0, len(codes), 2048):
        found = tagger.decode(np.stack(codes[i: i + 2048]))
        for window, at in zip(*np.nonzero(found), strict=True):
            row, start = places[i + window]
            inside = min(at, WINDOW - 1 - at)
            if inside > labels[row].get(start + at, (-1, 0))[0]:
                labels[row][start + int(at)] = (int(inside), int(found[window, at]))
        for window, (row, start) in enumerate(places[i: i + 2048]):  # ordinary text outvotes labels nearer an edge
            for at in [a for a in range(start, start + WINDOW) if a in labels[row] and not found[window, a - start]]:
                if min(at - start, WINDOW - 1 - at + start) > labels[row][at][0]:
                    labels[row][at] = (min(at - start, WINDOW - 1 - at + start), 0)
    out: list[list[Span]] = []
    for text, own, base in zip(texts, labels, known, strict=True):
        runs: list[list[int]] = []
        for at in sorted(a for a, (_, label) in own.items() if label and a < len(text)):
            if runs and runs[-1][2] == at and runs[-1][1] == own[at][1] - 1:
                runs[-1][2] = at + 1
            else:
                runs.append([at, own[at][1] - 1, at + 1])
        out.append([])
        for start, kind, end in runs:
            part = text[start:end]
            start, end = end - len(part.lstrip()), start + len(part.rstrip())
            enough = "@" in part if kind == 0 else len(_DIGITS.findall(part)) >= 7
            if enough and not any(a < end and start < b for a, _, b in base):
                out[-1].append((start, kind, end))
    return out


def find_spans(texts: list[str | None], tagger: Tagger | None) -> tuple[list[list[Span]], list[list[Span]]]:
    """Pattern spans and added spans of each text."""
    base: list[list[Span]] = [[] for _ in texts]
    rows = [i for i, t in enumerate(texts) if t and _HINT.search(t)]
    for i in rows:
        base[i] = pattern_spans(texts[i])
    added: list[list[Span]] = [[] for _ in texts]
    if tagger and rows:
        for i, spans in zip(rows, model_spans([texts[i] for i in rows], [base[i] for i in rows], tagger), strict=True):
            added[i] = spans
    return base, added


def train(docs: DataFrame, most_texts: int = 2000, seed: int = 0) -> Tagger:
    """Trains the tagger on snippets from at most ``most_texts`` texts with a digit or at sign (those with
    the smallest hash of their text), up to eight snippets each, labelled by the patterns. A third of the
    labelled phone numbers lose their plus or country code and a third of the addresses get spaces around
    the at sign, while the label stays. An empty table gives an untrained tagger."""
    rows = (docs.where(F.col("text").rlike("[0-9@]"))
            .select(F.slice(F.regexp_extract_all("text", F.lit(r"(?s).{0,48}[0-9@].{0,40}"), F.lit(0)), 1, 8).alias("parts"),
                    F.xxhash64("text").alias("order"))
            .orderBy("order", "parts").limit(most_texts).collect())
    rng, codes, labels = np.random.default_rng(seed), [], []
    for text in (p for r in rows for p in r["parts"]):
        marks = np.zeros(len(text), np.int64)
        spans = pattern_spans(text)
        for start, kind, end in spans:
            marks[start:end] = kind + 1
        for start, kind, end in reversed(spans):
            if rng.random() < 1 / 3 and kind in (0, 3):
                new = (re.sub(r"^\+[0-9]+ ?", "", text[start:end]) if kind == 3 and rng.random() < 0.7
                       else text[start:end].replace("+", "").replace("@", " @ "))
                text = text[:start] + new + text[end:]
                marks = np.concatenate([marks[:start], np.full(len(new), kind + 1), marks[end:]])
        at = int(rng.integers(0, max(1, len(text) - WINDOW + 1)))
        pad = (0, WINDOW - len(text[at: at + WINDOW]))
        codes.append(np.pad(Tagger.codes(text[at: at + WINDOW]), pad, constant_values=32))
        labels.append(np.pad(marks[at: at + WINDOW], pad))
    return Tagger().fit(np.array(codes), np.array(labels))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))


def detect(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the number of pattern spans per kind, ``base_sha256`` (of the pattern
    spans) and ``spans`` (all spans as ``kind:start:end``, in code points, by start).

    NULL and empty texts have no spans. Repeated rows give repeated results."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            base, added = find_spans(batch.column("text").to_pylist(), tagger)
            counts = np.array([[sum(k == kind for _, k, _ in spans) for kind in range(len(KINDS))] for spans in base],
                              np.int64).reshape(-1, len(KINDS))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c) for c in counts.T.copy()),
                 pa.array([hashlib.sha256(_joined(s).encode()).hexdigest() for s in base]),
                 pa.array([_joined(a + b) for a, b in zip(base, added, strict=True)])],
                names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def mask(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``docs`` with every found span of ``text`` replaced by its kind in brackets; other columns stay, but
    ``n_chars``, where there is one, follows the new text. NULL texts stay NULL."""
    def masked(text: str | None, spans: list[Span]) -> str | None:
        parts, done = [], 0
        for start, kind, end in sorted(spans):
            if start >= done:
                parts += [text[done:start], f"[{KINDS[kind].upper()}]"]
            elif end > done:  # overlaps the span before: its rest goes too
                parts.append("")
            done = max(done, end)
        return "".join([*parts, text[done:]]) if spans else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.column("text").to_pylist()
            new = [masked(t, a + b) for t, a, b in zip(texts, *find_spans(texts, tagger), strict=True)]
            at = batch.schema.get_field_index("text")
            batch = batch.set_column(at, "text", pa.array(new, batch.schema.field(at).type))
            if (at := batch.schema.get_field_index("n_chars")) >= 0:
                batch = batch.set_column(at, "n_chars", pa.array([None if t is None else len(t) for t in new],
                                                                 batch.schema.field(at).type))
            yield batch

    return docs.mapInArrow(run, docs.schema)


def personal_data_spans(spark, root: str) -> DataFrame:
    """The personal data of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return detect(docs, train(docs))
