"""Personal data in texts: certain matches, and doubtful ones judged by several weak labelers.

E-mail and IP addresses, payment cards and international phone numbers are found by pattern and
validity. Other groups of digits, and strings that mix letters and digits, may be local phone numbers,
identity numbers, passwords or access tokens. Three labelers vote on each: its form, a gazetteer of
words before it, and the characters that set it apart. Expectation-maximisation estimates how reliable
each labeler is; the chances that follow train the final classifier, which also sees a candidate's
length and characters. All of it runs as column expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import prod

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Guards keep a failed search from starting again inside the same run of characters.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: A string of letters and digits, a long number, or groups of digits.
CANDIDATE = (r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{8,}+"
             r"|(?<![0-9A-Za-z.+-])(?:[0-9]{7,12}|(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[-./\x20]{1,2}[0-9]{2,9}){1,3})(?![0-9A-Za-z-])")
LOCAL_NUMBER = (r"^(?:\(?[0-9]{2,5}\)?[-./\x20]{1,2}[0-9]{3,4}[-.\x20]?[0-9]{3,4}"
                r"|(?!000|666|9)[0-9]{3}([-\x20])[0-9]{2}\1[0-9]{4})$")
GAZETTEER = (r"(?i)\b(?:phone|tel|telephone|mobile|cell|call|fax|ssn|social security|id|passport|account"
             r"|password|passwd|pwd|pin|login|token|secret|credentials?|(?:api|access|private)[_\x20-]?key)\b")

_SPAN = "struct<kind:string,start:bigint,end:bigint,found:string,before:string>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, n: total + n)


def _running_totals(numbers: Column, levels: int = 3) -> Column:
    """Running totals of longs, by blocks of blocks: many matches in one text don't take quadratic time."""
    def within(part: Column, before: Column) -> Column:
        return F.transform(part, lambda _, i: before + _total(F.slice(part, F.lit(1), i + 1)))

    def across(blocks: Column) -> Column:
        return _with(_running_totals(F.transform(blocks, _total), levels - 1), lambda ends: F.flatten(F.transform(
            blocks, lambda part, i: _with(F.get(ends, i) - _total(part), lambda before: within(part, before)))))

    if levels == 1:
        return _with(numbers, lambda part: within(part, F.lit(0)))
    return _with(_with(numbers, lambda all_: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(all_), F.lit(1)), F.lit(32)),
        lambda at: F.slice(all_, at, F.lit(32)))), across)


def _parts(text: Column, pattern: str) -> Column:
    """The text as pairs of a match (``found``) and the ``gap`` before it; the last match is empty."""
    step = F.lit(rf"(?s)\G(.*?)((?:{pattern})|\z)")
    return F.arrays_zip(F.regexp_extract_all(text, step, F.lit(1)).alias("gap"),
                        F.regexp_extract_all(text, step, F.lit(2)).alias("found"))


def _before(part: Column) -> Column:
    return F.right(part["gap"], F.lit(40))


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Every match of ``pattern``, with its place in code points and the text just before it."""
    def spans(parts: Column) -> Column:
        ends = _running_totals(F.transform(parts, lambda part: (
            F.char_length(part["gap"]) + F.char_length(part["found"])).cast("long")))
        return F.zip_with(parts, ends, lambda part, end: F.struct(
            F.lit(kind).alias("kind"), (end - F.char_length(part["found"])).alias("start"), end.alias("end"),
            part["found"].alias("found"), _before(part).alias("before")))

    found = _with(F.filter(_parts(text, pattern), lambda part: part["found"] != ""), spans)
    return F.when(text.rlike(pattern), found).otherwise(F.array()).cast(f"array<{_SPAN}>")


def _replace(text: Column, pattern: str, valid: Callable[[Column], Column],
             mark: Callable[[Column], Column]) -> Column:
    """``text`` with ``mark(found)`` in place of each match whose part is ``valid``."""
    pieces = F.transform(_parts(text, pattern), lambda part: F.concat(part["gap"], F.when(
        (part["found"] != "") & valid(part), mark(part["found"])).otherwise(part["found"])))
    return F.when(text.rlike(pattern), F.array_join(pieces, "")).otherwise(text)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(place % 2 == 1, digit).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _is_ip(span: Column) -> Column:
    return span["found"].rlike(
        r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$")


def _is_card(span: Column) -> Column:
    digits = _digits(span["found"])
    return F.when(F.length(digits).between(13, 19), _passes_luhn(digits)).otherwise(False)


#: Pattern and further condition of each certain kind.
KINDS = {
    "email": (EMAIL, lambda span: F.lit(True)),
    "ip": (IP, _is_ip),
    "card": (CARD, _is_card),
    "phone": (PHONE, lambda span: F.length(_digits(span["found"])).between(9, 15)),
}


def certain_spans(text: Column) -> Column:
    """Valid e-mail and IP addresses, cards and phone numbers, by kind and then by place."""
    return F.concat(*(F.filter(_matches(text, kind, pattern), valid) for kind, (pattern, valid) in KINDS.items()))


def _without_certain(docs: DataFrame, column: str, mark: Callable[[str, Column], Column]) -> DataFrame:
    """``docs`` with ``mark(kind, found)`` for all certain personal data in ``column``, one kind after the other."""
    for kind, (pattern, valid) in KINDS.items():
        docs = docs.withColumn(column, _replace(F.col(column), pattern, valid, lambda found: mark(kind, found)))
    return docs


def _blank(kind: str, found: Column) -> Column:
    return F.repeat(F.lit("*"), F.char_length(found))


#: The labelers' votes come first, then what only the final classifier sees.
LABELERS, FEATURES = 3, 6


def _features(found: Column, before: Column) -> Column:
    """What is known of a candidate, as the bits of a number."""
    opaque = (F.length(found) >= 16) & (F.regexp_count(found, F.lit("[0-9][A-Za-z]")) >= 2)
    bits = [opaque | found.rlike(LOCAL_NUMBER),
            before.rlike(GAZETTEER),
            before.rlike(r"(?:^|[:=(#\n\"'])\s*$"),
            found.rlike("[A-Za-z]"),
            F.length(found) >= 16,
            found.rlike(r"[./\x20]")]
    return sum((bit.cast("int") * (1 << i) for i, bit in enumerate(bits)), F.lit(0))


@dataclass(frozen=True)
class Reliability:
    """The share of personal data, and how often each labeler votes for it and for other candidates."""

    prior: float
    on_personal: tuple[float, ...]
    on_other: tuple[float, ...]

    def chance(self, votes: int) -> float:
        def likelihood(rates):
            return prod(r if votes >> i & 1 else 1 - r for i, r in enumerate(rates))
        yes, no = self.prior * likelihood(self.on_personal), (1 - self.prior) * likelihood(self.on_other)
        return yes / (yes + no)


def estimate(counts: dict[int, int], steps: int = 50) -> Reliability:
    """Expectation-maximisation over how often each pattern of votes occurs."""
    now = Reliability(0.3, (0.9, 0.7, 0.6), (0.3, 0.05, 0.1))
    for _ in range(steps):
        chance = {votes: now.chance(votes) for votes in counts}
        yes = sum(n * chance[v] for v, n in counts.items())
        no = sum(counts.values()) - yes
        # One vote for and one against each labeler keep every rate between 0 and 1.
        now = Reliability(
            (yes + 1) / (yes + no + 2),
            tuple((sum(n * chance[v] for v, n in counts.items() if v >> i & 1) + 1) / (yes + 2)
                  for i in range(LABELERS)),
            tuple((sum(n * (1 - chance[v]) for v, n in counts.items() if v >> i & 1) + 1) / (no + 2)
                  for i in range(LABELERS)))
    return now


def _bits(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), *(features >> i & 1 for i in range(FEATURES))]).astype(float)


def train(counts: dict[int, int], steps: int = 30) -> list[float]:
    """Weights of a logistic classifier (the first is its bias), from how often each set of features occurs.

    Each candidate counts as personal by the chance that its votes give it.
    """
    votes: dict[int, int] = {}
    for features, n in counts.items():
        agreed = features % (1 << LABELERS)
        votes[agreed] = votes.get(agreed, 0) + n
    labelers = estimate(votes)
    # Two made-up candidates, one with all votes and one with none, keep the classes apart in any corpus.
    features = np.array([*counts, (1 << LABELERS) - 1, 0])
    x, n = _bits(features), np.array([*counts.values(), 1, 1], float)
    y = np.array([*(labelers.chance(f % (1 << LABELERS)) for f in counts), 1, 0])

    def loss(w: np.ndarray) -> float:
        return float(n @ (np.logaddexp(0, x @ w) - y * (x @ w)) + w @ w / 2)

    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 0.5 * (1 + np.tanh(x @ weights / 2))
        slope = x.T @ (n * (p - y)) + weights
        step = np.linalg.solve((x.T * (n * p * (1 - p))) @ x + np.eye(len(weights)), slope)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-9:
            step /= 2
        weights = weights - step
    return weights.tolist()


def _fit(docs: DataFrame) -> list[float]:
    """The final classifier, trained on the candidates of all texts; they give at most 64 sets of features."""
    texts = _without_certain(docs.select(F.col("text").cast("string")), "text", _blank)
    found = texts.select(F.explode(F.when(F.col("text").rlike(CANDIDATE), _parts(F.col("text"), CANDIDATE))).alias("part"))
    counts = (found.where("part.found != ''").groupBy(_features(F.col("part.found"), _before(F.col("part")))
                                                      .alias("features")).count())
    return train({row.features: row["count"] for row in counts.collect()})


def _accepts(weights: list[float], found: Column, before: Column) -> Column:
    personal = [f for f, odds in enumerate(_bits(np.arange(1 << FEATURES)) @ np.array(weights)) if odds > 0]
    return _features(found, before).isin(personal)


def _kind(found: Column) -> Column:
    return F.when(found.rlike("[A-Za-z]"), "secret").otherwise("number")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with an array ``spans`` of (kind, start, end, found, before), certain kinds first.

    Kinds are those of ``KINDS``, and ``number`` and ``secret`` for what the classifier accepts; the latter
    never overlap the others. Places count code points and ends are exclusive. Null and empty texts have no
    spans, an empty table gives an empty one. A column named ``spans`` is replaced; all others and repeated
    rows stay.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    weights = _fit(docs)
    rest = _without_certain(docs.withColumn("spans", F.struct(text.alias("rest"), certain_spans(text).alias("certain")))
                            .select("*", F.col("spans.rest").alias("_rest_of_text")), "_rest_of_text", _blank)
    doubtful = F.filter(_matches(F.col("_rest_of_text"), "", CANDIDATE),
                        lambda span: _accepts(weights, span["found"], span["before"]))
    return rest.withColumn("spans", F.concat("spans.certain", F.transform(
        doubtful, lambda span: span.withField("kind", _kind(span["found"]))))).drop("_rest_of_text")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, as ``<email>``.

    One kind is replaced after the other, and each is searched in what the ones before left. Null texts
    stay null, texts without personal data stay as they are, and so do all other columns.
    """
    weights = _fit(docs)
    masked = _without_certain(docs.withColumn("text", F.col("text").cast("string")), "text",
                              lambda kind, found: F.lit(f"<{kind}>"))
    return masked.withColumn("text", _replace(
        F.col("text"), CANDIDATE, lambda part: _accepts(weights, part["found"], _before(part)),
        lambda found: F.concat(F.lit("<"), _kind(found), F.lit(">"))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def documents_with_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    certain = F.filter("spans", lambda s: s["kind"].isin(*KINDS))
    counts = [_count(kind).alias(f"n_{kind}") for kind in KINDS]
    return find_personal_data(docs).select("doc_id", *counts, F.sha2(_listed(certain).cast("binary"), 256)
                                           .alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
