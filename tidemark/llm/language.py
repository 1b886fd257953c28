"""Language identification by compression.

A text compresses best with a dictionary of its own language.  The model is
one zstandard raw-content dictionary per language, cut from a bounded sample
of labelled documents.  A text gets the language whose dictionary leaves it
smallest, and the score says how clear the choice was.  Texts are compressed
in blocks, each with the dictionary alone: a long text would otherwise teach
the coder its own words, and all languages would come out alike.
"""

from __future__ import annotations

import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
# Shorter texts are repeated: a single copy may gain too little for the coder
# to compress it at all, and then all languages would tie.
_SHORT = 200
_BLOCK_BYTES = 1 << 14
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def normalized(text: str) -> str:
    """The words of ``text`` in lower case, without digits and signs, which
    say nothing about its language."""
    words = _NOT_LETTERS.sub(" ", text.lower()).strip()
    return words if any(map(str.isalpha, words)) else ""  # fractions alone are no words


def fit_language_dictionaries(labelled: DataFrame, sample_documents: int = 400,
                              document_chars: int = 1500) -> dict[str, bytes]:
    """One dictionary per ``lang`` from rows of ``labelled(text, lang)``.

    About ``sample_documents`` different texts per language, at least one,
    chosen by a hash of the text, give their first ``document_chars``
    characters each; copies of a text count once.  Rows without
    text or language are left out; a table without any gives no dictionary.
    """
    known = labelled.where("text is not null and lang is not null").select(
        F.col("lang").cast("string"), F.col("text").cast("string")).withColumn("hash", F.xxhash64("text"))
    place = F.expr("pmod(hash, 1000000)")
    found = known.select("lang", "hash").distinct().groupBy("lang").agg(F.count("*").alias("texts"), F.min(place).alias("least"))
    ends = {r.lang: max(sample_documents / r.texts * 1_000_000, r.least + 1.0) for r in found.collect()}
    if not ends:
        return {}
    end = F.create_map(*[F.lit(x) for pair in sorted(ends.items()) for x in pair])
    sample = known.where(place < end[F.col("lang")]).select(
        "lang", "hash", F.substring("text", 1, document_chars).alias("text")).dropDuplicates(["lang", "hash"])
    parts = defaultdict(list)
    for row in sample.select("lang", "text").collect():
        parts[row.lang].append(normalized(row.text))
    return {lang: " ".join(sorted(texts)).encode() for lang, texts in sorted(parts.items())}


def identify_languages(documents: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``.

    ``score`` is 0 for a tie between the two best languages and 1 for a text
    that takes no space beyond its dictionary; ties go to the language first
    in the alphabet.  NULL texts, texts without a letter, and all texts when
    there is no dictionary, are ``und`` with score 0.  Columns of these names
    that were there are replaced.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(dictionaries)

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        import zstandard

        pa.default_memory_pool().release_unused()  # what earlier batches and tasks left in this worker
        coders = {
            lang: zstandard.ZstdCompressor(level=3, write_content_size=False, write_dict_id=False, dict_data=(
                zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)))
            for lang, content in shipped.value.items()}
        languages, scores = [], []
        for text in texts:
            words = normalized(text.as_py() or "").encode()
            if not words or not coders:
                languages.append(UNDETERMINED)
                scores.append(0.0)
                continue
            if len(words) < _SHORT:
                words = b" ".join([words] * 4)
            blocks = [words[at: at + _BLOCK_BYTES] for at in range(0, len(words), _BLOCK_BYTES)]
            (best, lang), *others = sorted(
                (sum(len(c.compress(block)) for block in blocks), lang) for lang, c in coders.items())
            languages.append(lang)
            scores.append(1 - best / others[0][0] if others else 1.0)
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])
    found = documents.withColumn("_found", identify(F.col("text").cast("string")))
    return found.withColumns({"lang_pred": found["_found.lang_pred"], "score": found["_found.score"]}).drop("_found")
