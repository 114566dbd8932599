"""Personal data in documents.

Email addresses, IP addresses, payment cards and international phone numbers
have a fixed form and are always reported.  Weaker forms (national phone and
identity numbers, names, spelled-out addresses) are only candidates, and weak
supervision decides about them.  Labelers that look at a candidate's form, at a
word list and at its context each vote.  Expectation-maximisation over the
vote patterns of all candidates estimates how reliable each labeler is, and with
that how likely each pattern is personal data.  These likelihoods train the
final classifier, which sees the votes, a candidate's shape and the word before it.
Any two capitalised words may be a name; most aren't, and stay unreported.

Everything is DataFrame operations; only tables of vote patterns and of feature
buckets, whose sizes are fixed, reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectscope.sinks.tables import ensure_checkpoint_dir

LOCAL = r"[A-Za-z0-9._%+-]"
#: The fixed forms. A run of characters is matched from its start or from the end of the match before.
EMAIL = rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
BYTE_PARTS = r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Single separators between digits are replaced by JOINT before cards are looked for.
JOINT, OTHER = "\ue000", "\ue001"
THIRTEEN_DIGITS = r"[0-9](?:[\x20-]?[0-9]){12}"
CARD = f"(?<![0-9{JOINT}])[0-9{JOINT}]{{13,}}+"
KINDS = ("email", "ip", "card", "phone")

#: Common given names of several languages. They vote; people with other names are found by context.
GIVEN_NAMES = (
    "Ahmed", "Alexander", "Ali", "Alice", "Amit", "Ana", "Andrea", "Andrew", "Anna", "Antonio", "Barbara", "Carlos",
    "Carmen", "Catherine", "Charles", "Chen", "Christian", "Claire", "Daniel", "David", "Elena", "Elizabeth", "Emily",
    "Emma", "Fatima", "Francisco", "Franz", "George", "Hans", "Helen", "Hiroshi", "Ivan", "James", "Jan", "Javier",
    "Jean", "Jennifer", "Jessica", "Johann", "John", "Jorge", "José", "Juan", "Julia", "Karl", "Laura", "Linda",
    "Lisa", "Louis", "Lucas", "Luis", "Manuel", "Maria", "María", "Marie", "Mark", "Martin", "Mary", "Michael",
    "Miguel", "Mohammed", "Nicole", "Olga", "Patricia", "Paul", "Pedro", "Peter", "Pierre", "Rachel", "Rahul",
    "Richard", "Robert", "Sandra", "Sarah", "Sofia", "Sophie", "Stephen", "Susan", "Thomas", "William", "Wolfgang", "Yuki",
)
#: A capitalised word such as Brown, O'Brien or Jean-Pierre.
CAPITALISED = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:-\p{Lu}\p{Ll}++)?+"
#: Words that open a line or address somebody, and so are capitalised without being part of a name.
OPENING = r"(?:Attn|Call|Contact|Dear|Dr|From|Herr|Frau|Miss|Mr|Mrs|Ms|Name|Señora?|The|To|Write)\b"
#: Weaker forms by kind.
CANDIDATES = {
    "name": rf"(?<![\p{{L}}'’-])(?!{OPENING}){CAPITALISED}\x20{CAPITALISED}(?!\p{{L}})",
    "number": r"(?<![\w+.-])\(?[0-9]{2,4}\)?[\x20.-][0-9]{2,4}[\x20.-][0-9]{3,4}(?![\w-])",
    "address": r"(?<!\w)\w{2,64}+\x20?[\[(]?at[\])]\x20?\w{2,64}+\x20?[\[(]dot[\])]\x20?\w{2,8}+",
}
WELL_FORMED = r"^(?:\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|(?!(\S+)\x20\1$)\p{Lu}\S+\x20\p{Lu}\S{2,}|.*(?:@|dot|(?:\.[0-9]+){3}|\+[0-9]|[0-9]{13}).*)$"
LISTED = rf"(?:^(?:{'|'.join(GIVEN_NAMES)})[\x20-]|mail|\.com|\.org|\.net|^\+|^\(?[2-9][0-9]{{2}}\)?[\x20.-])"
CUES = r"(?i)\b(?:tel|phone|call|fax|mobile|m[oó]vil|contact|e-?mail|name|mr|mrs|ms|dr|ssn|passport|dni|ip|host|card|visa|write)\b[^\n]*$"
#: What stands right before a name.
NAME_CUES = r"(?i)\b(?:attn|author|call|contact|dear|dr|frau|herr|madame|miss|monsieur|mr|mrs|ms|name|nombre|nom|regards|señora?|signed|sincerely|write\x20to)\b[\s.:,-]*$"
CONTEXT = 24  # characters before a candidate
BUCKETS = 2048  # of hashed features, for each kind of candidate
ROUNDS = 30


def _no_spans() -> Column:
    return F.array().cast("array<struct<start:int,end:int,value:string>>")


def spans(text: Column, pattern: str) -> Column:
    """All matches from left to right as ``array<struct<start, end, value>>``, in code points."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.slice(F.split(text, pattern, -1), 1, F.size(values))
    placed = F.aggregate(
        F.arrays_zip(between.alias("gap"), values.alias("value")),
        F.struct(F.lit(0).alias("at"), _no_spans().alias("found")),
        lambda done, x: F.struct(
            (done["at"] + F.length(x["gap"]) + F.length(x["value"])).alias("at"),
            F.array_append(done["found"], F.struct(
                (done["at"] + F.length(x["gap"])).alias("start"),
                (done["at"] + F.length(x["gap"]) + F.length(x["value"])).alias("end"), x["value"].alias("value"),
            )).alias("found"),
        ),
    )
    return placed["found"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def fixed_forms(text: Column) -> dict[str, Column]:
    """The spans of each of KINDS. Most texts have none and only pass one cheap test for each."""
    joined = F.regexp_replace(F.translate(text, JOINT, OTHER), r"(?<=[0-9])[\x20-](?=[0-9])", JOINT)
    size = lambda x: F.length(_digits(x["value"]))
    found = {
        "email": (text.contains("@"), spans(text, EMAIL)),
        "ip": (text.rlike(IP), F.filter(spans(text, IP), lambda x: x["value"].rlike(BYTE_PARTS))),
        "card": (text.rlike(THIRTEEN_DIGITS), F.filter(
            spans(joined, CARD), lambda x: size(x).between(13, 19) & F.call_function("luhn_check", _digits(x["value"])))),
        "phone": (text.contains("+"), F.filter(spans(text, PHONE), lambda x: size(x).between(9, 15))),
    }
    return {kind: F.when(there, value).otherwise(_no_spans()) for kind, (there, value) in found.items()}


def _written(kind: str, found: Column) -> Column:
    return F.transform(found, lambda x: F.concat_ws(":", F.lit(kind), x["start"], x["end"]))


def _tagged(kind: str, fixed: bool, found: Column) -> Column:
    return F.transform(found, lambda x: F.struct(F.lit(kind).alias("kind"), F.lit(fixed).alias("fixed"), x.alias("at")))


def candidates(docs: DataFrame) -> DataFrame:
    """One row per span of either sort: ``row``, ``kind``, ``fixed``, ``start``, ``end``, ``votes`` and ``features``."""
    text = F.col("text")
    every = [_tagged(kind, True, found) for kind, found in fixed_forms(text).items()]
    every += [_tagged(kind, False, F.when(text.rlike(p), spans(text, p)).otherwise(_no_spans())) for kind, p in CANDIDATES.items()]
    start = F.col("c.at.start")
    low = F.greatest(F.lit(0), start - CONTEXT)
    found = docs.select(F.xxhash64("doc_id", "text").alias("row"), "text", F.explode(F.concat(*every)).alias("c")).select(
        "row", "c.kind", "c.fixed", start.alias("start"), F.col("c.at.end").alias("end"), F.col("c.at.value").alias("value"),
        F.substring(text, low + 1, start - low).alias("before"))
    votes = F.array(*(F.when(v, 1).otherwise(0) for v in (
        F.col("value").rlike(WELL_FORMED), F.col("value").rlike(LISTED),
        F.when(F.col("kind") == "name", F.col("before").rlike(NAME_CUES)).otherwise(F.col("before").rlike(CUES)))))
    shape = F.regexp_replace(F.regexp_replace("value", r"[0-9]+", "9"), r"\p{L}+", "a")
    word = F.regexp_extract("before", r"(\w+)\W*$", 1)
    of_kind = F.array_position(F.array(*map(F.lit, CANDIDATES)), F.col("kind")) - 1
    return found.select(
        "row", "kind", "fixed", "start", "end", votes.alias("votes"),
        F.when(~F.col("fixed"), F.array(*(
            (of_kind * BUCKETS + F.pmod(F.xxhash64(F.lit(n), x), F.lit(BUCKETS))).cast("int")
            for n, x in (("votes", votes), ("shape", shape), ("word", F.lower(word)), ("size", F.length("value")))))).alias("features"),
    )


def vote_likelihoods(patterns: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """How likely each vote pattern is personal data, from how many candidates have it.

    Labelers are taken to err independently; at first each is right in four of five cases.
    """
    if not patterns:
        return {}
    n = len(next(iter(patterns)))
    share, hit, alarm = 0.5, [0.8] * n, [0.2] * n
    total = sum(patterns.values())
    for _ in range(ROUNDS):
        likely = {}
        for votes in patterns:
            yes = share * math.prod(h if v else 1 - h for v, h in zip(votes, hit, strict=True))
            no = (1 - share) * math.prod(a if v else 1 - a for v, a in zip(votes, alarm, strict=True))
            likely[votes] = yes / (yes + no)
        true = sum(c * likely[v] for v, c in patterns.items())
        share = (true + 1) / (total + 2)
        hit = [(sum(c * likely[v] for v, c in patterns.items() if v[i]) + 0.8) / (true + 1) for i in range(n)]
        alarm = [(sum(c * (1 - likely[v]) for v, c in patterns.items() if v[i]) + 0.2) / (total - true + 1) for i in range(n)]
    return likely


def classified(found: DataFrame) -> DataFrame:
    """The weaker forms among :func:`candidates` with their ``probability``, by a naive Bayes classifier for each kind.

    Labelers err differently for each kind, so votes are compared within it.  A
    feature that was seen seldom says little: its odds start from those of its kind.
    """
    weak = found.where("not fixed")
    patterns: dict[str, dict[tuple[int, ...], int]] = {kind: {} for kind in CANDIDATES}
    for r in weak.groupBy("kind", "votes").count().collect():
        patterns[r.kind][tuple(r.votes)] = r["count"]
    likely = {kind: vote_likelihoods(counts) for kind, counts in patterns.items()}
    soft, prior = F.lit(0.0), F.lit(0.0)
    shares = []
    for kind, counts in patterns.items():
        share = (sum(c * likely[kind][v] for v, c in counts.items()) + 0.5) / (sum(counts.values()) + 1)
        shares.append(share)
        prior = F.when(F.col("kind") == kind, math.log(share / (1 - share))).otherwise(prior)
        for votes, p in likely[kind].items():
            soft = F.when((F.col("kind") == kind) & (F.col("votes") == F.array(*map(F.lit, votes))), p).otherwise(soft)
    sums = weak.select(soft.alias("p"), F.explode("features").alias("bucket")).groupBy("bucket").agg(
        F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect()
    weights = [0.0] * (BUCKETS * len(shares))
    for r in sums:
        share = shares[r.bucket // BUCKETS]
        weights[r.bucket] = math.log((r.yes + share) / share) - math.log((r.no + 1 - share) / (1 - share))
    table = F.split(F.lit(",".join(map(repr, weights))), ",")
    odds = F.aggregate("features", prior, lambda s, b: s + table[b].cast("double"))
    return weak.withColumn("probability", 1 / (1 + F.exp(-odds)))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, a count for each of KINDS, ``fixed`` and ``spans``.

    ``fixed`` lists the spans of fixed form as ``kind:start:end`` (code points,
    end exclusive), by kind in the order of KINDS, then by start.  ``spans`` adds
    those that the classifier accepts and that overlap none of fixed form.  Both
    are joined by commas.

    Null and empty texts have none.  Repeated rows get equal results, a null
    doc_id included.  Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = candidates(docs).checkpoint()
    accepted = classified(found).where("probability >= 0.5")
    taken = found.where("fixed").select("row", F.col("start").alias("from"), F.col("end").alias("to"))
    overlapping = (F.col("a.row") == F.col("b.row")) & (F.col("a.start") < F.col("b.to")) & (F.col("b.from") < F.col("a.end"))
    added = accepted.alias("a").join(taken.alias("b"), overlapping, "left_anti").groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("kind", "start", "end"))).alias("more"))
    text = F.coalesce("text", F.lit(""))
    forms = fixed_forms(F.col("text"))
    base = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), text.alias("text")).select(
        "doc_id", "row", *(_written(k, v).alias(k) for k, v in forms.items()))
    fixed = F.concat(*KINDS)
    more = F.coalesce(F.transform("more", lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), F.array().cast("array<string>"))
    return base.join(added, "row", "left").select(
        "doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS),
        F.array_join(fixed, ",").alias("fixed"), F.array_join(F.concat(fixed, more), ",").alias("spans"))
