"""Mixing sources to target weights by Pfair scheduling (Baruah and others, 1996), in built-in expressions only.

Each source's documents are laid end to end in a seeded order and cut into blocks of equal size. Block k,
from 0, of a source of weight w is released at slot floor(k / w) and due before slot ceil((k + 1) / w).
Every slot takes the released block with the earliest deadline. After any number of slots, each source
is then less than one block away from its share.

Every source, however light, has its own releases and deadlines, taken from its weight as given. Both the
slots and the offsets within a source come from prefix sums over many ranges, so neither the schedule nor
any source passes through a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.corpus import row_key, text_or_empty
from broadsheet.operators.deadlines import earliest_deadline_first
from broadsheet.operators.joins import salted_left_join
from broadsheet.operators.ordered import running_total
from broadsheet.session import Materializer, materialize, scratch_space

BLOCK_SIZE = 8192
# Each source's prefix sums are cut into 2 ** 12 ranges by the top bits of the shuffling hash.
_RANGE_BITS = 12
# Keeps a quotient such as 3 / 0.3 from missing its whole number for lack of binary digits.
_FLOAT_ERROR = 2.0**-48
# Leaves room in a long for the slots of a source whose weight is all but zero.
_MAX_RELEASE_TIME = 1 << 62


def default_document_size() -> Column:
    """The default size of a document: its code points, and one for its end."""
    return F.length(text_or_empty()) + 1


def compute_tempered_weights(
    docs: DataFrame,
    exponent: float = 0.5,
    keep: float = 0.8,
    size: Column | None = None,
    block_size: int | None = None,
) -> DataFrame:
    """``(source, weight)`` for a mixture in which large sources count for less.

    Weights follow the sources' sizes raised to ``exponent``, except that no source may run out before
    the mixture has ``keep`` times the corpus's size; what a small one lacks is spread over the others.

    A short block takes a whole slot. Given the mixture's ``block_size``, a source whose share reaches into
    its last block counts that block as full, so that many small sources still get their share of the text.
    """
    totals = docs.groupBy("source").agg(
        F.sum(_resolve_size(size)).cast("double").alias("total")
    )
    totals = materialize(
        totals.withColumn("appeal", F.pow("total", exponent)), "source-sizes"
    )
    scale, n_used_up = 0.0, -1
    while True:
        used_up = F.col("total") <= scale * F.col("appeal")
        wanted = keep * F.sum("total") - F.sum(
            F.when(used_up, F.col("total")).otherwise(0)
        )
        fill = totals.agg(
            F.count_if(used_up), wanted / F.sum(F.when(~used_up, F.col("appeal")))
        ).first()
        if fill[0] <= n_used_up or fill[1] is None:
            break
        n_used_up, scale = fill
    weight = F.least("total", scale * F.col("appeal"))
    if block_size:
        padded = F.ceil(F.col("total") / block_size) * block_size
        weight = F.when(weight > padded - block_size, padded).otherwise(weight)
    return totals.select("source", weight.alias("weight"))


def build_mix_schedule(
    docs: DataFrame,
    weights: DataFrame,
    block_size: int = BLOCK_SIZE,
    size: Column | None = None,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """One row per piece of a document in a block, for ``docs`` with a ``source`` and ``weights (source, weight)``.

    Gives ``doc_id``, ``source``, ``epoch``, the piece's ``start`` and ``length`` in units of ``size``, the source's
    share of the slots as ``weight``, and the ``block`` with its ``release``, ``deadline`` and ``slot``. Each source
    is gone through ``epochs`` times, and its last block takes a slot even if it is short. ``in_mix`` marks the
    slots before the first that finds its source used up.

    A source without a positive weight is left out, and null is a source like any other. Null and empty
    texts have size 1, and long ones span several blocks. Null ids and repeated rows are all scheduled.
    Tied deadlines go to the source that sorts first. No rows give no rows.
    """
    return (
        _schedule_chunks(docs, weights, block_size, size, epochs, seed)
        .select("key.doc_id", "*")
        .drop("key")
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    block_size: int = BLOCK_SIZE,
    size: Column | None = None,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """The whole rows of ``docs`` that begin within the mixture of :func:`mix_schedule`, in that order."""
    beginnings = _schedule_chunks(docs, weights, block_size, size, epochs, seed).filter(
        "in_mix AND start = 0"
    )
    # A stored key has nullable fields. If the join had to cast to that type, it would shuffle the texts once more.
    key = row_key().cast(beginnings.schema["key"].dataType).alias("key")
    rows = docs.select(key, F.struct("*").alias("row")).dropDuplicates(["key"])
    return rows.join(beginnings, "key").orderBy("slot", "offset").select("row.*")


def schedule_pfair_period(quotas: DataFrame) -> DataFrame:
    """``(lane, turn, phase)``: the slot within a period of each of a lane's ``quota`` turns, earliest deadline first.

    The period is the sum of the quotas.
    """
    weight = F.col("quota") / F.lit(quotas.agg(F.sum("quota")).first()[0])
    turn = F.explode(F.sequence(F.lit(0), F.col("quota") - 1))
    blocks = quotas.select(
        F.col("lane").alias("origin"), weight.alias("weight"), turn.alias("block")
    )
    with scratch_space(quotas.sparkSession) as store:
        period = _assign_slots(blocks, store).selectExpr(
            "origin AS lane", "block AS turn", "slot AS phase"
        )
        return materialize(period, "period")


def _schedule_chunks(
    docs: DataFrame,
    weights: DataFrame,
    block_size: int,
    size: Column | None,
    epochs: int,
    seed: int,
) -> DataFrame:
    with scratch_space(docs.sparkSession) as store:
        rows = store(
            docs.select(
                row_key(),
                F.struct("source").alias("origin"),
                _resolve_size(size).alias("size"),
            ),
            "sizes",
        )
        sources = _compute_source_stats(rows, weights, store)
        drawn = salted_left_join(
            rows, sources.select("origin", "weight"), ["origin"], ["key"]
        ).filter(F.isnotnull("weight"))
        drawn = store(drawn.withColumn("draw", F.xxhash64(F.lit(seed), "key")), "drawn")
        laid = running_total(
            drawn,
            ["origin"],
            F.shiftright("draw", 64 - _RANGE_BITS),
            ["draw", "key"],
            F.col("size"),
        )
        cut = _split_into_blocks(laid, block_size, epochs)
        cut = store(
            cut.select(
                "key", "origin", "weight", "epoch", "start", "length", "block", "offset"
            ),
            "pieces",
        )

        # Each source also asks for the first block that it lacks. The earliest slot of those ends the mixture.
        n_blocks = _integer_divide(
            F.col("total") * epochs + block_size - 1, F.lit(block_size)
        )
        lacking = sources.select(
            "origin", "weight", n_blocks.alias("block"), F.lit(True).alias("lacking")
        )
        present = cut.filter("offset = 0").select(
            "origin", "weight", "block", F.lit(False).alias("lacking")
        )
        blocks = store(
            _assign_slots(present.unionByName(lacking), store).drop("weight"), "blocks"
        )
        horizon = F.lit(blocks.filter("lacking").agg(F.min("slot")).first()[0]).cast(
            "long"
        )

        pieces = cut.join(blocks, ["origin", "block"]).select(
            *["key", "origin.source", "epoch", "start", "length", "weight"],
            *["block", "offset", "release", "deadline", "slot"],
            (F.col("slot") < horizon).alias("in_mix"),
        )
        return materialize(pieces, "mix")


def _compute_source_stats(
    rows: DataFrame, weights: DataFrame, store: Materializer
) -> DataFrame:
    """Per source that has rows and a weight: its ``total`` size and its ``weight`` as a share of all of them."""
    given = weights.filter("weight > 0").groupBy(F.struct("source").alias("origin"))
    given = given.agg(F.sum("weight").cast("double").alias("weight"))
    sources = store(
        rows.groupBy("origin").agg(F.sum("size").alias("total")).join(given, "origin"),
        "sources",
    )
    relative = F.col("weight") / F.lit(sources.agg(F.max("weight")).first()[0])
    # A sum of doubles would depend on their order, and its error would grow with the number of sources.
    whole = sources.agg(F.sum(relative.cast("decimal(38, 26)")).cast("double")).first()[
        0
    ]
    return sources.withColumn("weight", relative / F.lit(whole))


def _split_into_blocks(laid: DataFrame, block_size: int, epochs: int) -> DataFrame:
    """A row for each block that a document touches in each epoch, with the piece's ``offset`` in the block."""
    begin = F.col("epoch") * F.col("total") + F.col("before")
    end = begin + F.col("size")
    block_begin = F.col("block") * block_size
    piece_begin = F.greatest(begin, block_begin)
    blocks = F.sequence(
        _integer_divide(begin, F.lit(block_size)),
        _integer_divide(end - 1, F.lit(block_size)),
    )
    return (
        laid.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
        .withColumn("block", F.explode(blocks))
        .withColumn("start", piece_begin - begin)
        .withColumn("offset", piece_begin - block_begin)
        .withColumn("length", F.least(end, block_begin + block_size) - piece_begin)
    )


def _assign_slots(blocks: DataFrame, store: Materializer) -> DataFrame:
    """Add ``release``, ``deadline`` and ``slot`` to ``blocks (origin, weight, block)``."""
    block, weight = F.col("block"), F.col("weight")
    release = F.least(
        F.floor(block / weight * (1 + _FLOAT_ERROR)), F.lit(_MAX_RELEASE_TIME)
    )
    deadline = F.ceil((block + 1) / weight * (1 - _FLOAT_ERROR))
    jobs = blocks.withColumns({"release": release, "deadline": deadline})
    return earliest_deadline_first(jobs, ["origin", "block"], store)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _resolve_size(size: Column | None) -> Column:
    return F.greatest(default_document_size() if size is None else size, F.lit(1)).cast(
        "long"
    )
