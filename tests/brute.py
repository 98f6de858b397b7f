"""Brute-force versions of the jobs in plain Python, used to check the Spark jobs.

Everything here is written directly from the job descriptions, one row at a time, with no Spark:
the tables are read with PyArrow into Python lists.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections import Counter, defaultdict
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

NO_TAG = "#empty"
BOX = (-130.0, -20.0, 100.0, 50.0)


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def half_up(x: float, places: int) -> float:
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def distinct_by(rows: list[dict], key: str) -> list[dict]:
    seen = {}
    for r in rows:
        seen.setdefault(r[key], r)
    return list(seen.values())


def lines_of(text: str | None) -> list[str]:
    if text is None:
        return []
    return re.split(r"\r\n|\r|\n", text)


def split_lines(posts: list[dict], key: str = "post_id") -> list[tuple]:
    out = []
    for p in distinct_by(posts, key):
        for i, line in enumerate(lines_of(p["text"]), 1):
            out.append((p[key], i, line))
    return out


def tokenize(posts: list[dict]) -> list[tuple]:
    out = []
    for pid, ln, line in split_lines(posts):
        for j, tok in enumerate(line.split(" "), 1):
            out.append((pid, ln, j, tok))
    return out


def hashtag_counts(posts: list[dict], key: str = "post_id", group=None) -> Counter:
    c = Counter()
    for p in distinct_by(posts, key):
        g = group(p) if group else None
        for line in lines_of(p["text"]):
            for tok in line.split(" "):
                if "#" in tok:
                    c[(g, tok) if group else tok] += 1
    return c


def top(counter: Counter, k: int = 10) -> list[tuple]:
    ranked = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    return [(i, tag, n) for i, (tag, n) in enumerate(ranked, 1)]


def top_per_group(counter: Counter, k: int = 10) -> list[tuple]:
    groups = defaultdict(Counter)
    for (g, tag), n in counter.items():
        groups[g][tag] = n
    return [(g, *row) for g, c in groups.items() for row in top(c, k)]


def watchlist_counts(posts: list[dict], tags: list[str], key: str = "post_id", group=None) -> Counter:
    tracked = set(tags)
    c = Counter()
    for p in distinct_by(posts, key):
        for line in lines_of(p["text"]):
            for tok in line.split(" "):
                if tok in tracked:
                    c[(group(p), tok) if group else tok] += 1
    return c


def utc_day(ts: datetime):
    return ts.astimezone(timezone.utc).date()


def taxonomy_candidates(taxonomy: list[dict]) -> list[str]:
    best = {}
    for r in taxonomy:
        best[r["tag"]] = min(best.get(r["tag"], 10 ** 9), r["priority"])
    return [t for t, _ in sorted(best.items(), key=lambda kv: (kv[1], kv[0]))]


def winning_tag(line: str, candidates: list[str]) -> str | None:
    for t in candidates:
        if t in line:
            return t
    return None


def topics_of(taxonomy: list[dict]) -> dict[str, set[str]]:
    out = defaultdict(set)
    for r in taxonomy:
        out[r["tag"]].add(r["topic"])
    return out


class Scorer:
    """The lexicon rules, one line at a time."""

    def __init__(self, lexicon: list[dict], modifiers: list[dict]):
        self.lex = {r["token"]: r["valence"] for r in lexicon}
        self.boost = {r["token"].lower(): r["scalar"] for r in modifiers if r["kind"] in ("booster", "dampener")}
        self.neg = {r["token"].lower(): r["scalar"] for r in modifiers if r["kind"] == "negation"}

    def words(self, line: str) -> list[str]:
        out = []
        for w in line.split():
            if w not in self.lex:
                w = w.strip(string.punctuation)
            if len(w) >= 2:
                out.append(w)
        return out

    def weights(self, words: list[str]) -> list[float]:
        lower = [w.lower() for w in words]
        caps = [w.isupper() for w in words]
        mixed = not all(caps)
        but = lower.index("but") if "but" in lower else None
        vals = []
        for i, w in enumerate(lower):
            v = self.lex.get(words[i], self.lex.get(w, 0.0))
            if v != 0:
                mag = abs(v)
                if caps[i] and mixed:
                    mag += 0.733
                for d, f in ((1, 1.0), (2, 0.95), (3, 0.9)):
                    b = self.boost.get(lower[i - d], 0.0) if i >= d else 0.0
                    mag += b * f
                sign = 1.0 if v > 0 else -1.0
                neg = 1.0
                for d in (1, 2, 3):
                    if i >= d and self.neg.get(lower[i - d], 0.0) != 0:
                        neg = self.neg[lower[i - d]]
                        break
                if but is None or i == but:
                    contrast = 1.0
                else:
                    contrast = 0.5 if i < but else 1.5
                v = sign * mag * neg * contrast
            vals.append(v)
        return vals

    def score(self, line: str) -> tuple[float, float, float, float]:
        words = self.words(line)
        if not words:
            return (0.0, 0.0, 0.0, 0.0)
        vals = self.weights(words)
        s = 0.0
        for v in vals:
            s = s + v
        ex = min(line.count("!"), 4) * 0.292
        if s > 0:
            s = s + ex
        elif s < 0:
            s = s - ex
        compound = half_up(s / math.sqrt(s * s + 15.0), 4)
        pos = 0.0
        neg = 0.0
        neu = 0
        for v in vals:
            if v > 0:
                pos = pos + (v + 1.0)
            if v < 0:
                neg = neg + (v - 1.0)
            if v == 0:
                neu += 1
        if pos > abs(neg):
            pos = pos + ex
        elif pos < abs(neg):
            neg = neg - ex
        total = pos + abs(neg) + neu
        return (compound, half_up(abs(neg / total), 3), half_up(abs(pos / total), 3), half_up(abs(neu / total), 3))


def tag_peaks(lines: list[str], candidates: list[str], scorer: Scorer) -> dict[str, list[float]]:
    peaks: dict[str, list[float]] = {}
    for line in lines:
        tag = winning_tag(line, candidates)
        if tag is None:
            continue
        sc = scorer.score(line)
        cur = peaks.setdefault(tag, [0.0, 0.0, 0.0, 0.0])
        for i in range(4):
            cur[i] = max(cur[i], sc[i])
    return peaks


def mean_half_up(values: list[float], places: int = 4) -> float:
    total = sum(Decimal(repr(v)) for v in values)
    return float((total / len(values)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def topic_summary(peaks: dict[str, list[float]], taxonomy: list[dict]) -> list[tuple]:
    topics = topics_of(taxonomy)
    order = {}
    for r in taxonomy:
        order[r["topic"]] = min(order.get(r["topic"], 10 ** 9), r["topic_order"])
    by_topic = defaultdict(list)
    for tag, p in peaks.items():
        for topic in topics.get(tag, ()):
            by_topic[topic].append(p)
    out = []
    for topic, rows in by_topic.items():
        out.append((topic, len(rows), mean_half_up([r[2] for r in rows]), mean_half_up([r[1] for r in rows]),
                    mean_half_up([r[3] for r in rows])))
    return sorted(out, key=lambda r: (order.get(r[0], 10 ** 9), r[0]))


def decode(value: str | None) -> tuple[str | None, dict | None]:
    """(reason, message) of one raw feed value; reason is None for kept messages."""
    if value is None:
        return "malformed", None
    stripped = value.strip(" \t\r\n")
    try:
        msg = json.loads(stripped)
    except ValueError:
        return "malformed", None
    if not isinstance(msg, dict):
        return "malformed", None
    if "text" not in msg:
        return "no_text", None
    if msg["text"] is None:
        return "null_text", None
    if not isinstance(msg["text"], str):
        return "not_string", None
    return None, msg


def decoded_posts(feed: list[dict]) -> dict[int, dict]:
    out = {}
    for r in distinct_by(feed, "msg_id"):
        reason, msg = decode(r["value"])
        if reason is None:
            coords = msg.get("coordinates")
            point = coords.get("coordinates") if isinstance(coords, dict) else None

            def num(i):
                if isinstance(point, list) and len(point) > i and isinstance(point[i], (int, float)) and not isinstance(point[i], bool):
                    return float(point[i])
                return None

            lang = msg.get("lang")
            out[r["msg_id"]] = {
                "msg_id": r["msg_id"], "text": msg["text"], "lang": lang if isinstance(lang, str) else None,
                "lon": num(0), "lat": num(1),
            }
    return out


def reject_counts(feed: list[dict]) -> Counter:
    c = Counter()
    for r in distinct_by(feed, "msg_id"):
        reason, _ = decode(r["value"])
        if reason is not None:
            c[reason] += 1
    return c


def in_box(lon, lat, box=BOX) -> bool:
    w, s, e, n = box
    return lon is not None and lat is not None and w <= lon <= e and s <= lat <= n


def mentions(text: str | None, terms) -> bool:
    if text is None:
        return False
    low = text.lower()
    return any(t.strip().lower() in low for t in terms)
