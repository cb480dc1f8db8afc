"""Find personal data: strict patterns, and a span classifier trained by weak supervision.

Four kinds (email, ip, card, phone) are found by their patterns and checks. National phone
numbers, identity numbers and bank accounts have weaker patterns, so several labelers vote on
every candidate span: its form, a gazetteer of prefixes and endings, the words before it, and
its surroundings. Expectation-maximisation over the counts of vote patterns estimates how
reliable each labeler is; the resulting probabilities train a logistic classifier, which
decides about the weaker kinds.

Spans are found and judged by DataFrame expressions. The driver sees only counts by pattern of
votes and features, of which there are a few thousand at most.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actigrid.llm.tables import cut_lineage, read_table

# Possessive repetitions and looks at the character before keep long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",  # a run with fewer digits can't pass, nor can any part of it
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WEAK_PATTERNS = {
    "local_phone": r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}",
    "identity": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "account": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}",
}
WEAK = r"(?<![0-9A-Za-z+.-])(?:" + "|".join(WEAK_PATTERNS.values()) + r")(?![0-9A-Za-z])"
KINDS = [*PATTERNS, *WEAK_PATTERNS]
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Gazetteer: endings of addresses, calling codes, card issuers and account countries.
KNOWN = {
    "email": r"\.(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$",
    "ip": r"^(?!0|127|255)",
    "card": r"^(?:4|5[1-5]|3[47]|6)",
    "phone": r"^\+(?:1|3[0-9]|4[0-9]|5[0-9]|6[0-6]|7|8[1246]|9[0-58])",
    "local_phone": r"^\(?[2-9]",
    "identity": r"^(?!000|666|9)",
    "account": r"^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|LU|NL|PT)",
}
FOR = r"(?i)(?:call|phone|tel|mobile|fax|contact|mail|write to|address|card|visa|ssn|social security|iban|account|ip)\W*$"
AGAINST = r"(?i)(?:version|isbn|issn|order|invoice|part|page|section|doi|total|room|no\.|number of)\W*$"
LABELERS = ("form", "known", "context", "surroundings")
CONTEXT = 24  # characters before a span that the context labeler reads
ROUNDS = 50
GROUP_PARTS = 128  # parts of a text whose places are summed up together
MARK, NO_MARK = "\u0001", "\u0002"
SPAN = "array<struct<start:int,end:int,value:string,before:string,after:string>>"


def parts_of(text: Column, pattern: str) -> Column:
    """The text cut at its leftmost non-overlapping matches: parts with odd numbers are the matches."""
    return F.split(F.regexp_replace(text, f"({pattern})", f"{MARK}$1{MARK}"), MARK)


def group_lengths(parts: Column) -> Column:
    """Code points in each group of GROUP_PARTS parts."""
    return F.transform(F.sequence(F.lit(1), F.size(parts), F.lit(GROUP_PARTS)), lambda first: F.aggregate(
        F.slice(parts, first, GROUP_PARTS), F.lit(0), lambda total, part: total + F.length(part)))


def spans_of(parts: Column, lengths: Column) -> Column:
    """The matches with their places in code points.

    Places are summed up by group, because a list is copied for each entry that it gets: one list
    for the whole text would take time that grows with the square of its matches.
    """
    def in_group(length: Column, group: Column) -> Column:
        first = group * GROUP_PARTS
        before = F.aggregate(F.slice(lengths, F.lit(1), group), F.lit(0), lambda total, n: total + n)
        start = F.struct(before.alias("at"), F.array().cast(SPAN).alias("found"))

        def step(state: Column, i: Column) -> Column:
            part, end = F.get(parts, i), state["at"] + F.length(F.get(parts, i))
            span = F.struct(state["at"].alias("start"), end.alias("end"), part.alias("value"), F.right(F.get(parts, i - 1), F.lit(CONTEXT)).alias("before"),
                            F.coalesce(F.left(F.get(parts, i + 1), F.lit(1)), F.lit("")).alias("after"))
            return F.struct(end.alias("at"), F.when(i % 2 == 1, F.concat(state["found"], F.array(span).cast(SPAN))).otherwise(state["found"]).alias("found"))

        return F.aggregate(F.sequence(first, F.least(first + GROUP_PARTS, F.size(parts)) - 1), start, step)["found"]

    return F.when(F.size(parts) > 1, F.flatten(F.transform(lengths, in_group))).otherwise(F.array().cast(SPAN))


def luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the right counts double, with its digits added."""
    each = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda d: d != ""),
                       lambda d, i: F.when(i % 2 == 1, (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5)).otherwise(d.cast("int")))
    return F.aggregate(each, F.lit(0).cast("long"), lambda total, d: total + d) % 10 == 0


def well_formed(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & luhn(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def judged(kind: str, spans: Column) -> Column:
    """Spans with their kind, whether they have the kind's form, and the labelers' votes (1, 0 or -1)."""
    vote = lambda good, bad: F.when(good, 1).when(bad, -1).otherwise(0)

    def one(s: Column) -> Column:
        form = well_formed(kind, s["value"])
        known = s["value"].rlike(KNOWN[kind])
        clean = ~s["before"].rlike(r"[\p{L}\p{N}#$/_-]$") & ~s["after"].rlike(r"^[\p{L}\p{N}/_%]")
        return F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), form.alias("form"),
            F.array(vote(form if kind in PATTERNS else F.lit(False), ~form), vote(known, ~known),
                    vote(s["before"].rlike(FOR), s["before"].rlike(AGAINST)), vote(clean, ~clean)).alias("votes"),
            s["value"].rlike("[ .()-]").alias("grouped"),
            F.least(F.floor(F.length(s["value"]) / 4), F.lit(8)).cast("int").alias("length"))

    return F.transform(spans, one)


def candidates(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """For each row, the spans of every pattern: `strict` of the four kinds, `weak` of the others."""
    text = F.translate(F.coalesce(text_col, F.lit("")), MARK, NO_MARK)
    patterns = PATTERNS | {"weak": WEAK}
    # Each step refers to the columns of the one before, so that no text is cut again for each of its matches.
    found = (docs.select(F.col(id_col).alias("id"), text.alias("text"))
             .select("id", *[parts_of(F.col("text"), pattern).alias(kind) for kind, pattern in patterns.items()])
             .select("*", *[group_lengths(F.col(kind)).alias(f"{kind}_lengths") for kind in patterns])
             .select("id", *[spans_of(F.col(kind), F.col(f"{kind}_lengths")).alias(kind) for kind in patterns]))
    strict = F.concat(*[judged(kind, F.col(kind)) for kind in PATTERNS])
    of_kind = lambda kind: F.filter("weak", lambda s: s["value"].rlike(f"^(?:{WEAK_PATTERNS[kind]})$"))
    return found.select("id", strict.alias("strict"), F.concat(*[judged(kind, of_kind(kind)) for kind in WEAK_PATTERNS]).alias("weak"))


def reliabilities(votes: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Probability that spans of each vote pattern are personal data, by expectation-maximisation.

    Each labeler has its own chances of voting -1, 0 and 1 on true and on false spans; at first
    a labeler that votes is taken to be right in four of five cases.
    """
    chance = np.array([[[0.4, 0.5, 0.1], [0.1, 0.5, 0.4]]] * votes.shape[1])  # labeler, truth, vote
    share = 0.5
    for _ in range(ROUNDS):
        logs = np.log([1 - share, share]) + sum(np.log(chance[k][:, votes[:, k] + 1]).T for k in range(votes.shape[1]))
        truth = np.exp(logs - logs.max(1, keepdims=True))
        truth /= truth.sum(1, keepdims=True)
        weight = truth * count[:, None]
        share = np.clip(weight[:, 1].sum() / weight.sum(), 0.01, 0.99)
        for k in range(votes.shape[1]):
            for vote in (-1, 0, 1):
                chance[k, :, vote + 1] = weight[votes[:, k] == vote].sum(0) + 1
            chance[k] /= chance[k].sum(1, keepdims=True)
    return truth[:, 1]


def span_weights(spans: DataFrame) -> list[float]:
    """Weights of the span classifier: a constant, then one for each of `features`."""
    rows = spans.select(F.explode(F.concat("strict", "weak")).alias("s")).groupBy("s.votes", "s.grouped", "s.length").count().collect()
    if not rows:
        return [0.0] * (3 + len(LABELERS))
    votes, count = np.array([row.votes for row in rows]), np.array([float(row["count"]) for row in rows])
    target = reliabilities(votes, count)
    inputs = np.column_stack([np.ones(len(rows)), votes, [row.grouped for row in rows], [row.length / 8 for row in rows]])
    weights = np.zeros(inputs.shape[1])
    for _ in range(ROUNDS):  # Newton's method with a small penalty
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (count * (target - p)) - weights
        weights += np.linalg.solve((inputs * (count * p * (1 - p))[:, None]).T @ inputs + np.eye(len(weights)), slope)
    return weights.tolist()


def accepted(span: Column, weights: list[float]) -> Column:
    features = [F.lit(1), *[span["votes"][k] for k in range(len(LABELERS))], span["grouped"].cast("int"), span["length"] / 8]
    # Order and part numbers have the same forms; only the words before them tell them apart.
    return (sum((F.lit(w) * x for w, x in zip(weights, features, strict=True)), F.lit(0.0)) > 0) & (span["votes"][LABELERS.index("context")] == 1)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and spans of personal data in each text, in code points with the end excluded.

    A null or empty text has none. Repeated rows are each reported; other columns are ignored.
    The four strict kinds are always kept; spans of the weaker kinds are added where the
    classifier accepts them and they overlap no strict one.
    """
    spans = cut_lineage(candidates(docs, id_col, text_col))
    weights = span_weights(spans)
    strict = F.filter("strict", lambda s: s["form"])
    more = F.filter("weak", lambda s: accepted(s, weights) & ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    names = F.array(*map(F.lit, KINDS))
    told = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.filter("base", lambda s: s["kind"] == KINDS.index(kind))
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return (spans.select("id", "weak", strict.alias("base")).select(
        F.col("id").alias(id_col), *counts, F.sha2(told(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        told(F.concat("base", more)).alias("spans")))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document of the corpus."""
    return find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
