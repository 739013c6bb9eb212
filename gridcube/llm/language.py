"""Language identification by compression with a dictionary for each language."""

from __future__ import annotations

import re

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcube.llm.samples import sample_per_class
from gridcube.llm.words import slices

#: At most so many documents of each language, none longer than so many bytes, fill its dictionary.
SAMPLE_DOCUMENTS, SAMPLE_BYTES = 150, 16_384
DICTIONARY_BYTES = 1 << 17
#: Longer texts are compressed in pieces of so many bytes at most, each within reach of the whole dictionary.
PIECE_BYTES = 1 << 15
#: The second best size must exceed the best by a part in so many, in whole bytes.
MARGIN_PARTS = 200
UNDETERMINED = "und"

_NO_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str) -> str:
    """Lower-cased words of letters, with a space between."""
    return _NO_LETTERS.sub(" ", text.lower())


def fit_dictionaries(labelled: DataFrame) -> list[tuple[str, bytes]]:
    """A raw-content dictionary for each language, the most frequent first.

    labelled has columns id, text and lang. Reads a bounded sample of it and
    collects as much; the number of languages is taken to be small.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    common = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    usable = labelled.where(F.octet_length("text") <= SAMPLE_BYTES)
    texts: dict[str, list[str]] = {}
    for row in sample_per_class(usable, "lang", SAMPLE_DOCUMENTS, "id").orderBy("id", "text").toLocalIterator():
        texts.setdefault(row["lang"], []).append(letters(row["text"]))
    order = sorted(texts, key=lambda lang: (-common[lang], lang))
    return [(lang, "\n".join(texts[lang]).encode()[:DICTIONARY_BYTES]) for lang in order if "".join(texts[lang]).strip()]


def compressors(dictionaries: list[tuple[str, bytes]]) -> list[zstandard.ZstdCompressor]:
    """One compressor for each dictionary, with small tables that stay in the processor's cache."""
    out = []
    for _, content in dictionaries:
        settings = zstandard.ZstdCompressionParameters(
            window_log=18, hash_log=15, chain_log=15, search_log=3, min_match=4, target_length=8,
            strategy=zstandard.STRATEGY_GREEDY, write_content_size=0, write_checksum=0, write_dict_id=0,
        )
        trained = zstandard.ZstdCompressionDict(content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        trained.precompute_compress(compression_params=settings)
        out.append(zstandard.ZstdCompressor(dict_data=trained, compression_params=settings))
    return out


def choose(sizes: list[int]) -> tuple[int, float, bool]:
    """The place of the least size, a score from 0 to 1, and whether it is clearly the least.

    The score gives each language half the weight for every byte that it needs
    more. The first of equal sizes wins.
    """
    best = min(sizes)
    second = min((s for i, s in enumerate(sizes) if i != sizes.index(best)), default=2 * best)
    return sizes.index(best), 1 / sum(0.5 ** min(s - best, 60) for s in sizes), second - best >= best // MARGIN_PARTS


class Judge:
    """Names the language of a text, with a score and whether to accept it."""

    def __init__(self, dictionaries: list[tuple[str, bytes]]):
        self.names, self.compressors = [name for name, _ in dictionaries], compressors(dictionaries)

    def __call__(self, text: str | None) -> tuple[str, float, bool]:
        text = letters(text or "")
        if not self.names or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        text = text.encode()
        count = -(-len(text) // PIECE_BYTES)
        pieces = [text[len(text) * k // count : len(text) * (k + 1) // count] for k in range(count)]
        place, score, clear = choose([sum(len(c.compress(piece)) for piece in pieces) for c in self.compressors])
        return self.names[place], score, clear


def identify_languages(docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The language whose dictionary compresses a whole text best.

    labelled has columns id, text and lang. Returns one row for each row of docs:
    doc_id, lang_pred, score (0 to 1) and accepted.

    A null text and one without a letter get und, score 0, and are not accepted.
    Nor is a text whose two best sizes are too near each other for its length;
    very short texts, which can't show a margin, are accepted. Of equal sizes the
    more frequent language wins. Without labelled rows everything is und. Other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_dictionaries(labelled))

    def predict(batches):
        judge = Judge(shared.value)
        for batch in slices(batches, "text"):
            lang, score, clear = zip(*map(judge, batch.column(1).to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lang), pa.array(score), pa.array(clear)], ["doc_id", "lang_pred", "score", "accepted"]
            )

    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return docs.mapInArrow(predict, "doc_id long, lang_pred string, score double, accepted boolean")


def remove_unidentified(docs: DataFrame, labelled: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of docs whose language is accepted, with all their columns; see identify_languages."""
    shared = docs.sparkSession.sparkContext.broadcast(fit_dictionaries(labelled))

    def known(batches):
        judge = Judge(shared.value)
        for batch in slices(batches, text_column):
            yield batch.filter(pa.array([judge(text)[2] for text in batch.column(text_column).to_pylist()]))

    return docs.mapInArrow(known, docs.schema)
