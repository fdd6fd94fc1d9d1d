"""What each quality filter removes, in every order in which the filters could run.

Each filter leaves one table: the ids that fail it. What survives a sequence of
filters is what an anti join with each of their tables leaves, and the rest of
an audit are differences between survivors. Only the set of filters before a
step counts, not their order. So every id that fails anything is followed
through all sets at once: before each join it is copied, once with and once
without that filter, and the join removes it only where the filter applies.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize

#: Texts held by more than one in so many documents are looked up without a shuffle; there are fewer such texts than this.
HOT_TEXTS = 1000


def text_facts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "source") -> DataFrame:
    """One written row for each document: row (unique), id, part, the checks of its text and its digest.

    Words are runs without space or control characters 9 to 13. A null text is
    empty, a null part the empty string.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"), F.coalesce(text_column, F.lit("")).alias("text"))
    split = texts.withColumn("words", F.regexp_extract_all("text", F.lit(r"([^\x20\x09-\x0D]+)"), F.lit(1)))
    words, capitals = F.size("words"), F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    checks = {
        "short": words < 50,
        "repetitive": 100 * F.size(F.array_distinct("words")) < 65 * words,
        "capitals": 100 * capitals.cast("long") > 5 * F.length("text"),
        "symbols": F.col("text").rlike("[#$%&*|]"),
    }
    digest = F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest")
    return materialize(split.select(F.monotonically_increasing_id().alias("row"), "id", "part", *[check.alias(name) for name, check in checks.items()], digest))


def copies(facts: DataFrame) -> DataFrame:
    """Rows whose text a smaller id has too.

    The few texts that hold more than a thousandth of all rows each are
    broadcast, so no task of the join gets more rows than that for one text.
    """
    groups = materialize(facts.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1"))
    limit = facts.count() / HOT_TEXTS
    hot, others = F.broadcast(groups.filter(F.col("n") > limit)), groups.filter(F.col("n") <= limit)
    frequent = facts.join(hot, "digest").filter("id > first")
    rare = facts.join(hot, "digest", "left_anti").join(others, "digest").filter("id > first")
    return frequent.select("row").union(rare.select("row"))


def failing_rows(facts: DataFrame) -> dict[str, DataFrame]:
    """One table of failing rows for each of five filters.

    A: fewer than 50 words. B: fewer than 65% of the words are distinct.
    C: more than 5% of the characters are capitals A to Z. D: holds one of
    ``#$%&*|``. E: has the same text as a document with a smaller id.
    """
    tables = {letter: facts.filter(check).select("row") for letter, check in zip("ABCD", ("short", "repetitive", "capitals", "symbols"), strict=True)}
    return {letter: materialize(rows) for letter, rows in (tables | {"E": copies(facts)}).items()}


def survivors(rows: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """The rows that pass each set of filters, with the set as bits in ``applied`` (first filter: 1)."""
    out = rows.withColumn("applied", F.lit(0))
    for k, table in enumerate(failing.values()):
        both = out.withColumn("applies", F.explode(F.array(F.lit(False), F.lit(True))))
        left = both.alias("r").join(table.alias("f"), F.expr("r.row = f.row AND r.applies"), "left_anti")
        out = left.withColumn("applied", F.col("applied") + F.when(F.col("applies"), 1 << k).otherwise(0)).drop("applies")
    return out


def audit_filters(rows: DataFrame, failing: dict[str, DataFrame], labels: DataFrame) -> DataFrame:
    """What every filter does at every step of every order.

    ``rows`` has row (unique), id and part. ``failing`` names each filter by one
    letter and holds the rows that fail it. ``labels`` has doc_id, quality and
    toxic; an id with several labels is good or toxic if one of them says so.

    Returns for each part, order of filters and step: the filter, the rows kept
    after the step, those removed by it, those that fail it but were removed
    before (redundant), those that fail no other filter (unique_fails), the
    removed ones with quality 1 (good_lost) and toxic 1 (toxic_lost), and
    ``shapley``, the filter's removals over all orders together. Repeated rows
    and rows without an id count like others; the latter have no label. Without
    rows there is no part and the result is empty.
    """
    letters = "".join(failing)
    everyone = rows.groupBy("part").agg(F.count("*").alias("total"))
    failed = None
    for table in failing.values():
        failed = table if failed is None else failed.union(table)
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(*[F.max((F.col(old) == 1).cast("int")).alias(new) for old, new in (("quality", "good"), ("toxic", "toxic"))])
    touched = rows.select("row", "id", "part").join(failed, "row", "left_semi").join(known, "id", "left").drop("id")
    sums = [F.count("*").alias("n"), *[F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in ("good", "toxic")]]
    left = survivors(touched, failing).groupBy("part", "applied").agg(*sums)
    left = left.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("applied", F.struct("n", "good", "toxic")))).alias("left"))

    orders = " ".join("".join(order) for order in permutations(letters))
    steps = everyone.join(left, "part", "left").withColumn("filter_order", F.explode(F.split(F.lit(orders), " ")))
    steps = steps.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))
    bit = f"shiftleft(1, instr('{letters}', {{}}) - 1)"
    steps = steps.withColumn("own", F.expr(bit.format("substring(filter_order, step, 1)")))
    steps = steps.withColumn("before", F.expr(f"aggregate(slice(split(filter_order, ''), 1, step - 1), 0, (set, x) -> set | {bit.format('x')})"))

    def passed(applied: str, what: str = "n") -> str:
        return f"coalesce(try_element_at(left, {applied}).{what}, 0L)"

    every = (1 << len(letters)) - 1
    figures = {
        "kept": f"total - {passed('0')} + {passed('before | own')}",
        "removed": f"{passed('before')} - {passed('before | own')}",
        "redundant": f"{passed('0')} - {passed('own')} - {passed('before')} + {passed('before | own')}",
        "unique_fails": f"{passed(f'{every} - own')} - {passed(str(every))}",
        "good_lost": f"{passed('before', 'good')} - {passed('before | own', 'good')}",
        "toxic_lost": f"{passed('before', 'toxic')} - {passed('before | own', 'toxic')}",
    }
    table = steps.select("part", "filter_order", "step", "own", *[F.expr(sql).alias(name) for name, sql in figures.items()])
    table = table.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own")))
    return table.select("part", "filter_order", "step", F.expr(f"substring('{letters}', cast(log2(own) as int) + 1, 1)").alias("filter"), *figures, "shapley")
