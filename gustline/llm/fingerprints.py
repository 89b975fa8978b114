"""Document fingerprints by one-permutation MinHash, written in Spark's own column functions.

Each shingle of five words is hashed once. The high bits of the hash choose a bin and the smallest hash of each bin
stays. An empty bin copies another one: it tries bins in an order of its own that all documents share, so that two
documents that leave it empty copy the same bin where they can. The low-order bits of all bins, packed into 64-bit
numbers, make the fingerprint. Two fingerprints agree in a bin by chance once in 2^BITS times, which `likeness` takes out.

Words are the runs of characters other than white space, with A to Z in lower case. A text with fewer words than a
shingle has one shingle of them all. A text without words (null texts too) has an empty fingerprint, which is fully
like another empty one and unlike all others. Equal texts have equal fingerprints; repeated rows stay separate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.llm.text import ascii_lower, read_table, text_or_empty, words

SHINGLE_WORDS, BINS, BITS = 5, 256, 4
#: Bins that an empty bin tries one by one, before it picks among all full ones at once.
TRIES = 6
_BIN_SHIFT = 63 - (BINS.bit_length() - 1)
_REST = (1 << _BIN_SHIFT) - 1
_LANES = 64 // BITS
#: Ranges of ids for each shuffle partition, when every document is brought together with the next one.
SPANS_PER_PARTITION = 16


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is worked out once, however often and deep inside other functions it is used."""
    return F.transform(F.array(value), body)[0]


def _bin(hashed: Column) -> Column:
    return F.shiftright(hashed, _BIN_SHIFT)


def bin_minima(text_words: Column) -> Column:
    """The smallest shingle hash of each bin, null for bins without any."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(text_words) - (SHINGLE_WORDS - 1), F.lit(1)))
    hashes = F.transform(starts, lambda i: F.shiftrightunsigned(F.xxhash64(F.slice(text_words, i, SHINGLE_WORDS)), 1))
    # One mark at the end of each bin's range gives every bin a smallest value.
    marks = F.lit([((i + 1) << _BIN_SHIFT) - 1 for i in range(BINS)])
    smallest = _with(F.sort_array(F.concat(hashes, marks)), lambda ordered: F.filter(
        ordered, lambda hashed, i: (i == 0) | (_bin(F.get(ordered, i - 1)) != _bin(hashed))))
    return F.transform(smallest, lambda hashed: F.when(hashed.bitwiseAND(F.lit(_REST)) != _REST, hashed))


def fill_bins(minima: Column) -> Column:
    """The bins with each empty one filled from a full one."""
    def fill(bins: Column) -> Column:
        tried = F.aggregate(F.sequence(F.lit(1), F.lit(TRIES)), bins, lambda state, attempt: F.transform(
            state, lambda value, i: F.coalesce(value, F.get(bins, F.pmod(F.xxhash64(i, attempt), F.lit(BINS)).cast("int")))))
        return _with(F.filter(bins, lambda value: value.isNotNull()), lambda full: F.transform(
            tried, lambda value, i: F.coalesce(value, F.array_min(F.transform(
                full, lambda other: F.struct(F.xxhash64(i, _bin(other)).alias("turn"), other.alias("value"))))["value"])))

    return _with(minima, fill)


def fingerprint(text: Column) -> Column:
    """The packed low-order bits of a text's bins as an array of longs; null for a text without words."""
    def pack(codes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(BINS // _LANES - 1)), lambda i: F.aggregate(
            F.slice(codes, i * _LANES + 1, _LANES), F.lit(0).cast("long"),
            lambda packed, code: F.shiftleft(packed, BITS).bitwiseOR(code)))

    def codes(bins: Column) -> Column:
        # The bin's number goes in, so that bins which hold copies of one hash don't all agree by chance at once.
        return F.transform(bins, lambda value, i: F.xxhash64(value, i).bitwiseAND(F.lit((1 << BITS) - 1)))

    return _with(words(ascii_lower(text_or_empty(text))), lambda found: F.when(
        F.size(found) > 0, _with(codes(fill_bins(bin_minima(found))), pack)))


def fingerprint_text(packed: Column) -> Column:
    """A fingerprint as hex digits; an empty text for one of a text without words."""
    return F.coalesce(F.array_join(F.transform(packed, lambda value: F.lpad(F.hex(value), 16, "0")), ""), F.lit(""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated similarity of two fingerprinted texts' shingle sets, from 0 to 1."""
    lowest = sum(1 << BITS * i for i in range(_LANES))

    def unequal(x: Column, y: Column) -> Column:
        def lanes(differing: Column) -> Column:
            joined = differing
            for shift in range(1, BITS):
                joined = joined.bitwiseOR(F.shiftright(differing, shift))
            return F.bit_count(joined.bitwiseAND(F.lit(lowest)))
        return _with(x.bitwiseXOR(y), lanes)

    agreeing = 1 - F.aggregate(F.zip_with(a, b, unequal), F.lit(0), lambda total, n: total + n) / BINS
    chance = 2.0 ** -BITS
    return (F.when(a.isNull() & b.isNull(), 1.0).when(a.isNull() | b.isNull(), 0.0)
            .otherwise(F.greatest((agreeing - chance) / (1 - chance), F.lit(0.0))))


def with_next(rows: DataFrame, id_column: str, next_columns: dict[str, str], tie_column: str) -> DataFrame:
    """Add columns of the row with the next larger id (the first row follows the last); `next_columns` maps new names to old.

    Ids are cut into ranges of about equal size, and the row that begins a range is also sent to the range before
    it. So each row is shuffled once and no task orders the whole table. Equal ids are ordered by `tie_column`; null
    ids come last.
    """
    spark, key = rows.sparkSession, F.col(id_column)
    spans = SPANS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = rows.select(id_column).agg(F.min(key), F.percentile_approx(key, [i / spans for i in range(1, spans)], 20 * spans)).first()
    edges = sorted({bounds[0], *(bounds[1] or [])} - {None})
    n, starts = len(edges), F.lit(edges) if edges else F.array()
    steps = F.lit([1 << i for i in reversed(range(n.bit_length()))])
    at = F.aggregate(steps, F.lit(0), lambda low, step: F.when(F.get(starts, low + step) <= key, low + step).otherwise(low))
    span = F.when(key.isNull(), F.lit(max(n - 1, 0))).otherwise(at)
    placed = rows.withColumn("span", span)
    begins = F.get(starts, F.col("span")) == key
    own = F.struct(F.col("span").alias("range"), F.lit(False).alias("guest"))
    guest = F.struct(F.pmod(F.col("span") - 1, F.lit(max(n, 1))).alias("range"), F.lit(True).alias("guest"))
    sent = placed.select("*", F.inline(F.when(begins, F.array(own, guest)).otherwise(F.array(own)))).drop("span")
    order = Window.partitionBy("range").orderBy("guest", key.asc_nulls_last(), tie_column)
    following = F.lead(F.struct(*[F.col(old).alias(new) for new, old in next_columns.items()])).over(order)
    return (sent.withColumn("following", following).where("NOT guest")
            .select(*rows.columns, *[F.col("following")[new].alias(new) for new in next_columns]))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of the text it becomes when its last quarter is taken from the next document.

    near_edited and near_next say how like the document's fingerprint is to that of its edited text and to that of the next document.
    """
    texts = read_table(spark, data_dir, "documents").select("doc_id", text_or_empty("text").alias("text"))
    printed = texts.withColumn("packed", fingerprint(F.col("text")))
    pairs = with_next(printed, "doc_id", {"next_text": "text", "next_packed": "packed"}, "text")
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - quarter), F.substring("next_text", F.lit(1), quarter))
    pairs = pairs.withColumn("edited", edited).withColumn("edited_packed", fingerprint(F.col("edited")))
    return pairs.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                        fingerprint_text(F.col("packed")).alias("fingerprint"),
                        fingerprint_text(F.col("edited_packed")).alias("edited_fingerprint"),
                        likeness(F.col("packed"), F.col("edited_packed")).alias("near_edited"),
                        likeness(F.col("packed"), F.col("next_packed")).alias("near_next"))
