"""Personal data in text: fixed patterns as seeds, and identifiers found by the contexts the seeds share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.session import checkpointed

# Possessive quantifiers and the look-behinds keep long runs linear; they match what the plain forms match.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Five letters and digits or more, one digit at least, from the start of their run.
IDENTIFIER = (r"(?<![A-Za-z0-9])(?<![A-Za-z0-9][._-])(?=(?:[A-Za-z][._-]?)*+[0-9])"
              r"[A-Za-z0-9](?:[._-]?[A-Za-z0-9]){4,}+")
KINDS = ("email", "ip", "card", "phone", "id")
BYTE_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$"
ROUNDS = 3
CONFIDENCE = 0.9
ORDINARY = 0.2
CONTEXT_CHARACTERS = 60
WHITE_SPACE = " \t\n\x0b\f\r"


def matches(text: Column, pattern: str) -> Column:
    """Every match, leftmost first and without overlap: ``start``, ``end`` (code points), ``value`` and ``before``,
    what stands in front of it."""
    found = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    parts = F.arrays_zip(found.alias("value"), F.split(text, pattern, -1).alias("gap"))
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")

    def last(*texts: Column) -> Column:
        """The end of the last word and, after white space, one space."""
        whole = F.concat(*texts)
        word = F.rtrim(whole, F.lit(WHITE_SPACE))
        return F.concat(F.substring(word, -CONTEXT_CHARACTERS, CONTEXT_CHARACTERS), F.when(word != whole, " ").otherwise(""))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        before = last(state["last"], part["gap"])
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"), before.alias("before"))
        return F.struct(end.alias("at"), last(before, F.coalesce(part["value"], F.lit(""))).alias("last"),
                        F.when(part["value"].isNull(), state["spans"])
                        .otherwise(F.array_append(state["spans"], span)).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("last"), none.alias("spans"))
    walk = F.aggregate(parts, begin, add, lambda s: s["spans"])
    return F.when(text.rlike(pattern), walk).otherwise(none)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    back = F.reverse(number)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(back, i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def base_spans(text: Column) -> Column:
    """All spans that match a fixed pattern and its check: ``start, order, end, value, before`` sorted; ``order`` is
    the kind's place."""
    length = lambda s: F.length(digits(s["value"]))
    found = [
        F.when(F.contains(text, F.lit("@")), matches(text, EMAIL)),
        F.filter(matches(text, IP), lambda s: s["value"].rlike(BYTE_PARTS)),
        F.filter(matches(text, CARD), lambda s: length(s).between(12, 19) & passes_luhn(digits(s["value"]))),
        F.when(F.contains(text, F.lit("+")), F.filter(matches(text, PHONE), lambda s: length(s).between(9, 15))),
    ]
    none = F.array().cast("array<struct<start:int,order:int,end:int,value:string,before:string>>")
    place = lambda k: lambda s: F.struct(s["start"].alias("start"), F.lit(k).alias("order"), s["end"].alias("end"),
                                         s["value"].alias("value"), s["before"].alias("before"))
    spans = [F.coalesce(F.transform(x, place(k)), none) for k, x in enumerate(found)]
    return F.sort_array(F.concat(*spans))


def trusted_contexts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """``context`` values after which nearly every identifier is personal data.

    ``candidates`` has ``context``, ``value``, ``seed`` (it is a span of a fixed pattern) and ``apart`` (white space
    follows the context). A context is trusted if a share of CONFIDENCE of its different values are seeds or stand
    after another trusted context too, which is settled in ROUNDS rounds. Words that stand before ordinary text in
    more than a share ORDINARY of their places in ``texts(text)`` never are. Both are shares, so they do not depend on
    the size of the table; nine seeds are the least that let one unknown value in. Words of more than
    CONTEXT_CHARACTERS characters are told apart by their ends, here and in ``candidates``.
    """
    words = (texts.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("context")).where("context <> ''")
             .select(F.substring("context", -CONTEXT_CHARACTERS, CONTEXT_CHARACTERS).alias("context")).groupBy("context").agg(F.count("*").alias("words")))
    edges = candidates.where("context <> ''").groupBy("context", "value").agg(
        F.max("seed").alias("known"), F.count("*").alias("n"), F.count_if("apart").alias("apart"))
    places = edges.groupBy("context").agg(F.sum("n").alias("n"), F.sum("apart").alias("apart"))
    ordinary = F.coalesce("words", F.lit(0)) - F.col("apart")
    rare = places.join(words, "context", "left").where(ordinary <= ORDINARY * (ordinary + F.col("n"))).select("context")
    edges = checkpointed(edges.join(rare, "context").select("context", "value", "known"))
    for step in range(ROUNDS):
        trusted = (edges.groupBy("context").agg(F.avg(F.col("known").cast("int")).alias("share"))
                   .where(F.col("share") >= CONFIDENCE).select("context"))
        if step < ROUNDS - 1:
            # what a trusted context reveals counts for the others
            revealed = edges.join(trusted, "context").select("value", F.lit(True).alias("revealed")).distinct()
            edges = checkpointed(edges.join(revealed, "value", "left").select(
                "context", "value", (F.col("known") | F.coalesce("revealed", F.lit(False))).alias("known")))
    return trusted


def personal_data(documents: DataFrame) -> DataFrame:
    """Personal data in every text of ``documents(doc_id, text)``, one row per input row.

    ``base`` holds the spans of the fixed patterns (email, IP address, payment card, phone number) and
    ``spans`` those and the identifiers found by context, kind ``id``, which never overlap a base span. Both
    are arrays of ``start, order, end``: code points, end exclusive, ``order`` the place in KINDS. Null and
    empty texts have no spans; rows that repeat are answered alike, and other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = documents.select(F.col("doc_id").cast("long").alias("doc_id"), base_spans(text).alias("seeds"),
                             matches(text, IDENTIFIER).alias("ids"))
    found = checkpointed(found.withColumn("row", F.monotonically_increasing_id()))
    place = lambda s: F.struct(s["start"].alias("start"), s["order"].alias("order"), s["end"].alias("end"))
    word = F.lower(F.regexp_extract("x.before", r"([^\s]+)\s*$", 1)).alias("context")
    inside = lambda s: (s["start"] < F.col("x.end")) & (s["end"] > F.col("x.start"))
    columns = ["row", word, F.col("x.before").rlike(r"\s\z").alias("apart"), "x.value", "x.start", "x.end"]
    candidates = checkpointed(
        found.select("row", F.explode("seeds").alias("x")).select(*columns, F.lit(True).alias("seed"))
        .union(found.select("row", "seeds", F.explode("ids").alias("x")).where(~F.exists("seeds", inside))
               .select(*columns, F.lit(False).alias("seed"))))
    found = found.withColumn("base", F.transform("seeds", place))
    more = (candidates.where("not seed").join(trusted_contexts(candidates, documents.select(text.alias("text"))), "context").groupBy("row")
            .agg(F.collect_list(F.struct("start", F.lit(KINDS.index("id")).alias("order"), "end")).alias("more")))
    return found.join(more, "row", "left").select(
        "doc_id", "base", F.when(F.col("more").isNull(), F.col("base"))
        .otherwise(F.sort_array(F.concat("base", "more"))).alias("spans"))


def as_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["order"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["order"] == KINDS.index(kind))).cast("long")


def redact(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with every span replaced by its kind in square brackets."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    spans = personal_data(documents).select(F.col("doc_id").alias("id"), "spans").dropDuplicates(["id"])
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    step = lambda s, x: F.when(x["start"] < s["at"], s).otherwise(F.struct(
        x["end"].alias("at"), F.concat(s["out"], F.substring(s["text"], s["at"] + 1, x["start"] - s["at"]),
                                       F.get(names, x["order"])).alias("out"), s["text"].alias("text")))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"), text.alias("text"))
    end = lambda s: F.concat(s["out"], F.substring(s["text"], s["at"] + 1, F.length(s["text"])))
    return documents.join(spans, documents["doc_id"].eqNullSafe(spans["id"])).select(
        documents["doc_id"], F.aggregate("spans", start, step, end).alias("text"))
