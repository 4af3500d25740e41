"""Document fingerprints by consistent weighted sampling (Ioffe, 2010), in built-in functions.

Two texts agree in a sample with a probability equal to their generalised Jaccard similarity: the
sum over all terms of the smaller weight, divided by the sum of the larger.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldlane.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    let,
    sanitized_text,
    join_document_results,
)

NUM_SAMPLES = 32

# In lower-case text, anything but ASCII controls, spaces and punctuation.
TERM_PATTERN = "[a-z0-9\x80-\U0010ffff]+"

# The winning draw times the text's total weight is standard exponential. It exceeds this once in
# 500 million samples, so draws that are sure to be larger need not be worked out.
_HOPELESS = 20.0


def _weighted_terms(text: Column) -> Column:
    """Each distinct lower-case word as a hashed `term`, with the bytes it covers as `weight`."""
    words = F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)

    def with_length(word: Column) -> Column:
        return F.shiftleft(F.xxhash64(word), 8).bitwiseOR(
            F.least(F.octet_length(word), F.lit(255))
        )

    def counted(terms: Column) -> Column:
        def weighted(ends: Column) -> Column:
            def run(end: Column, at: Column) -> Column:
                occurrences = (end - F.coalesce(F.get(ends, at - 1), F.lit(-1))).cast(
                    "double"
                )
                weight = occurrences * terms[end].bitwiseAND(255)
                weights = weight.alias("weight"), F.log(weight).alias("log_weight")
                return F.struct(terms[end].alias("term"), *weights)

            return F.transform(ends, run)

        places = F.transform(terms, lambda _, at: at)
        ends = F.filter(places, lambda at: ~terms[at].eqNullSafe(F.get(terms, at + 1)))
        return let(ends, weighted)

    return let(F.sort_array(F.transform(words, with_length)), counted)


def _uniform(bits: Column, part: int) -> Column:
    """One of four independent numbers between 0 and 1 in a 64-bit hash."""
    return (F.shiftrightunsigned(bits, 16 * part).bitwiseAND(0xFFFF) + 0.5) * 2.0**-16


def weighted_signatures(
    rows: DataFrame, by: Sequence[str], samples: int = NUM_SAMPLES
) -> DataFrame:
    """The `signature` of the `text` that the columns `by` identify: an array of 32-bit samples.

    A term is a lower-case word. Its weight is its count times its length in bytes, up to 255, so
    that short stop words weigh little. A null text or one without words has all samples 0.
    Repeated rows give one result. Texts are not shuffled, only their samples.
    """
    keys = [f"key_{place}" for place in range(len(by))]
    weighted = rows.select(*by, _weighted_terms(sanitized_text())).toDF(*keys, "terms")
    total = F.aggregate("terms", F.lit(0.0), lambda so_far, one: so_far + one.weight)
    weighted = weighted.withColumn("hopeless", F.try_divide(F.lit(_HOPELESS), total))
    terms = weighted.select(*keys, "hopeless", F.inline_outer("terms"))
    draws = terms.withColumn("sample", F.explode(F.lit(list(range(samples)))))
    draws = draws.withColumn("bits", F.xxhash64("term", "sample"))

    # Minus the logarithm of a product of two uniform numbers is Gamma(2, 1).
    bits = F.col("bits")
    weight = F.col("weight")
    hopeless = F.col("hopeless")
    for_r = _uniform(bits, 0) * _uniform(bits, 1)
    for_c = _uniform(bits, 2) * _uniform(bits, 3)
    r = F.col("r")
    beta = F.col("beta")
    level = F.col("level")
    draw = F.col("draw")
    # A draw is at least c / (weight · e^r), and c is at least 4 (1 - √for_c) / (1 + √for_c).
    has_a_chance = (
        4.0 * (1.0 - F.sqrt(for_c)) * for_r < (1.0 + F.sqrt(for_c)) * weight * hopeless
    )
    draws = (
        draws.withColumn("r", F.when(has_a_chance, -F.log(for_r)))
        .withColumn("beta", F.when(r.isNotNull(), _uniform(F.xxhash64(bits), 0)))
        .withColumn("level", F.floor(F.col("log_weight") / r + beta))
        .withColumn(
            "draw",
            F.when(r.isNotNull(), -F.log(for_c) * F.exp(-r * (level - beta + 1.0))),
        )
    )

    # With the draw in the high bits and the sample in the low ones, a plain minimum picks it.
    rank = (draw / hopeless * 2.0**30).cast("long")
    bid = F.shiftleft(rank, 32).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64("term", level), 32)
    )
    # Unlike a filter, a generator is not pushed down, which would work the draw out twice.
    takes_part = (draw < hopeless) | F.isnull("term")
    bids = draws.withColumn("bid", F.explode(F.when(takes_part, F.array(bid))))
    winners = (
        F.min(F.when(F.col("sample") == sample, F.col("bid")))
        for sample in range(samples)
    )
    signature = F.array(
        *(F.coalesce(won.bitwiseAND(2**32 - 1), F.lit(0)) for won in winners)
    )
    return bids.groupBy(*keys).agg(signature).toDF(*by, "signature")


def fingerprint(signature: Column) -> Column:
    """A signature as text, with eight hexadecimal digits per sample."""
    digits = F.transform(signature, lambda sample: F.lpad(F.hex(sample), 8, "0"))
    return F.lower(F.array_join(digits, ""))


def signature_similarity(signature: Column, other: Column) -> Column:
    """The share of equal samples, which estimates the generalised Jaccard similarity."""
    equal = F.zip_with(signature, other, lambda one, two: one == two)
    return F.size(F.filter(equal, lambda same: same)) / F.size(signature)


def fingerprint_documents(
    documents: DataFrame, samples: int = NUM_SAMPLES
) -> DataFrame:
    """The documents with their `signature` and `fingerprint`; other columns are carried along."""
    signatures = weighted_signatures(
        documents.select(*document_key(), "text"), DOCUMENT_KEY, samples
    )
    columns = {
        "signature": F.col("signature"),
        "fingerprint": fingerprint(F.col("signature")),
    }
    return join_document_results(documents, signatures, columns)
