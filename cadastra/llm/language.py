"""Language identification by compression.

A text compresses best when the compressor already knows its language.  Per
language, a zstandard dictionary of plain sample text is made from labelled
documents; each text is compressed with every dictionary and belongs to the
language that gives the fewest bytes.  When the runner-up comes too close,
the answer is not to be trusted and the text is rejected.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The bounded sample a dictionary is made of: documents per language, and bytes of each and of all.
SAMPLE_DOCUMENTS = 400
SAMPLE_BYTES = 2048
DICTIONARY_BYTES = 65_536
# Compressors that a task keeps, about 600 KB each; those of further languages are made anew for each batch of texts.
KEPT_COMPRESSORS = 200

# Texts are compressed in blocks of this many bytes, so that the dictionary matters throughout a long text.
BLOCK_BYTES = 1024
# Share of the bytes by which the best language must beat the next.
LEAST_MARGIN = 0.005

# Everything in ASCII but letters becomes a blank.
LETTERS_ONLY = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))
NOT_IDENTIFIED = "und"


class Profile(NamedTuple):
    lang: str
    sample: bytes


def words(text: str) -> list[bytes]:
    """Lower-case words in UTF-8."""
    return text.lower().encode("utf-8", "replace").translate(LETTERS_ONLY).split()


def learn_profiles(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> list[Profile]:
    """A sample for every language from columns ``doc_id``, ``text`` and ``lang``,
    the language with the most documents first.

    Rows without text or language are left out.  The sample of each language is
    bounded: its documents whose ids hash lowest, as far as they are needed."""
    known = labelled.filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    often = known.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang")
    counted = often.collect()
    # only a share of a large language is ranked: about four times the documents wanted, however many there are
    drawn = F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5 <= 4.0 * sample_documents / F.col("n")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "start")
    letters = F.octet_length(F.regexp_replace("start", r"[\x00-@\[-`{-\x7F]+", " "))
    rows = (known.join(F.broadcast(labelled.sparkSession.createDataFrame(counted, often.schema)), "lang").filter(drawn)
            .select("lang", "doc_id", F.substring("text", 1, SAMPLE_BYTES).alias("start"))
            .withColumn("n", F.row_number().over(order)).filter(F.col("n") <= sample_documents)
            .withColumn("before", F.sum(letters).over(order.rowsBetween(Window.unboundedPreceding, -1)))
            .filter(F.coalesce("before", F.lit(0)) < 2 * DICTIONARY_BYTES).select("lang", "start").orderBy("n").collect())
    samples: dict[str, list[bytes]] = {row["lang"]: [] for row in counted}
    for row in rows:
        samples[row["lang"]] += words(row["start"])
    return [Profile(lang, b" ".join(sample)[:DICTIONARY_BYTES]) for lang, sample in samples.items()]


def identify_language(text: Column, profiles: list[Profile], least_margin: float = LEAST_MARGIN) -> Column:
    """A struct of ``lang``, ``score`` (0 to 1) and ``accepted`` for a text.

    ``lang`` is ``und`` and ``accepted`` false for a null text, one without a
    letter, or when nothing was learned.  Equal sizes go to the language with
    more labelled documents, with score 0.  A word counts once in a text, so
    that repetition doesn't outweigh the rest."""
    kept = {}

    def compressor(i: int):
        import zstandard
        if i in kept:
            return kept[i]
        settings = zstandard.ZstdCompressionParameters(
            window_log=17, hash_log=16, chain_log=16, search_log=4, min_match=3, target_length=8,
            strategy=zstandard.STRATEGY_LAZY2, write_content_size=False, write_dict_id=False)
        known = zstandard.ZstdCompressionDict(profiles[i].sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(compression_params=settings)
        made = zstandard.ZstdCompressor(dict_data=known, compression_params=settings)
        if i < KEPT_COMPRESSORS:
            kept[i] = made
        return made

    @F.pandas_udf("lang string, score double, accepted boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        out = [(NOT_IDENTIFIED, 0.0, False)] * len(texts)
        blocks = {}
        for row, text in enumerate(texts):
            if profiles and text and any(map(str.isalpha, text)):
                distinct = b" ".join(dict.fromkeys(words(text)))
                blocks[row] = [distinct[i:i + BLOCK_BYTES] for i in range(0, len(distinct), BLOCK_BYTES)]
        # per text the fewest bytes, their language, and the fewest of the others
        best = dict.fromkeys(blocks, (math.inf, 0, math.inf))
        for i in range(len(profiles) if blocks else 0):
            compress = compressor(i).compress
            for row, parts in blocks.items():
                size = sum(len(compress(b)) for b in parts)
                least, lang, other = best[row]
                best[row] = (size, i, least) if size < least else (least, lang, min(other, size))
        for row, (least, lang, other) in best.items():
            margin = (other - least) / max(other, 1) if len(profiles) > 1 else 1.0
            # a margin of a quarter is as sure as it gets
            out[row] = (profiles[lang].lang, min(1.0, 4 * margin), margin >= least_margin)
        return pd.DataFrame(out, columns=["lang", "score", "accepted"])

    return identify(text)
