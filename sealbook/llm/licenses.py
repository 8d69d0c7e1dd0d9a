"""License detection by diagonal voting, using only built-in Spark functions.

Each word n-gram in a document is hashed and joined to the template n-grams. A match votes for its
diagonal: its position in the document minus its position in the template. An exact copy puts all
votes on one diagonal, and each inserted or deleted word shifts the remaining votes to a
neighbouring one. Voting only generates candidates: where a diagonal and its neighbours have enough
votes, the surrounding words are searched for the span closest to the template by edit distance.
The texts are read once, and only the words around matches are shuffled.
"""

import string
from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from sealbook.llm.columns import let, null_to_empty
from sealbook.llm.documents import DOCUMENT_KEY, select_with_document_key
from sealbook.llm.license_templates import TEMPLATES, LicenseTemplate

# Digits, lowercase letters and all non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

NGRAM_WORDS = 3

# Each n-gram row carries a passage rather than the whole document, to keep rows small.
PASSAGE_WORDS = 512

# Templates are broadcast, so their total size is capped.
MAX_TEMPLATE_CHARS = 1_000_000

# For word-level edit distance, each distinct template word is encoded as one of the 20,992
# unified CJK ideographs, and any other word as a question mark.
_SYMBOLS = range(0x4E00, 0xA000)
_UNMATCHED = "?"

_MATCH_KEY = [*DOCUMENT_KEY, "n_words", "template"]

# Prevents floating-point error from flooring a whole number to the integer below.
_EPSILON = 1e-9

_GRID_STEPS = [3**power for power in reversed(range(19))]


def tokenize_license_text(text: Column) -> Column:
    """Split text into words, lowercasing ASCII letters only."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return one row per template match: `doc_id`, `label`, `start`, `end`, `similarity`.

    Positions are zero-based word offsets, and `end` is exclusive. `similarity` is 1 minus the
    fraction of words edited. Templates too short to allow a deletion (by default, up to four
    words) must match exactly. Null and empty texts have no spans, and long texts are not
    truncated. Spans of different templates may overlap; if two spans of the same template mostly
    overlap, the more similar one is kept, with ties going to the shorter. Rows with the same id
    and text are treated as one document, and other columns are ignored.
    """
    spans = _scan(docs, templates, min_similarity).filter("label IS NOT NULL")
    return spans.select("doc_id", "label", "start", "end", "similarity")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Aggregate the matches from `find_license_spans` into one row per document.

    `n_base`, `first_word`, `last_word` and `base_labels` are the count, minimum start, maximum
    start and labels of the base template spans. `labels` and `score` (the highest similarity)
    cover all templates. A document without spans has empty labels, null starts and a score of 0.
    Empty input produces empty output.
    """

    def concat_labels(label: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(label)), ",")

    base_start = F.when(F.col("base"), F.col("start"))
    per_document = _scan(docs, templates, min_similarity).groupBy(
        *DOCUMENT_KEY, "n_words"
    )
    return per_document.agg(
        F.count(base_start).alias("n_base"),
        F.min(base_start).alias("first_word"),
        F.max(base_start).alias("last_word"),
        concat_labels(F.when(F.col("base"), F.col("label"))).alias("base_labels"),
        concat_labels(F.col("label")).alias("labels"),
        F.coalesce(F.max("similarity"), F.lit(0.0)).alias("score"),
    ).drop("text_hash")


def _scan(
    docs: DataFrame, templates: Sequence[LicenseTemplate], min_similarity: float
) -> DataFrame:
    """Return the verified spans, plus one sentinel row with a null template per document."""
    if not 0 < min_similarity <= 1:
        raise ValueError("the least similarity must lie above 0 and not above 1")
    template_df = _build_template_table(docs.sparkSession, templates, min_similarity)
    widths, margin = template_df.agg(
        F.collect_set("width"), F.expr("max(size + drift)")
    ).first()
    doc_ngrams = _document_ngrams(docs, widths, margin or 0)
    candidates = _select_candidate_diagonals(
        _count_diagonal_votes(doc_ngrams, _template_ngrams(template_df))
    )

    template_metadata = template_df.select(
        "template", "label", "base", "size", "vocabulary", "spelling"
    )
    spans = (
        candidates.join(F.broadcast(template_metadata), "template", "left")
        .withColumn("found", _encode_as_symbols("stretch"))
        .withColumn("span", F.explode_outer(_find_best_span(min_similarity)))
        .filter("template IS NULL OR span IS NOT NULL")
    )
    return _suppress_overlapping_spans(spans).selectExpr(
        *_MATCH_KEY,
        "label",
        "base",
        "bigint(span.start) AS start",
        "bigint(span.start + span.length) AS end",
        "-span.rank AS similarity",
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate], min_similarity: float
) -> DataFrame:
    """Build a table of each template's `words`, symbol encoding (`spelling`) and match thresholds.

    A matching span has at most `drift` edits and shares at least `least_votes` n-grams of `width`
    words with the template.
    """
    if not 0 < sum(len(template.text) for template in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates must hold 1 to {MAX_TEMPLATE_CHARS:,} characters"
        )
    if max(len(template.text) for template in templates) > 2 * len(_SYMBOLS):
        raise ValueError(
            f"a template may hold at most {2 * len(_SYMBOLS):,} characters"
        )
    rows = [
        F.struct(*map(F.lit, (template_id, *row)))
        for template_id, row in enumerate(templates)
    ]
    df = spark.range(0, 1, 1, 1).select(F.inline(F.array(*rows)))
    df = df.toDF("template", *LicenseTemplate._fields)
    df = df.withColumn("words", tokenize_license_text(F.col("text"))).filter(
        "size(words) > 0"
    )

    size, width = F.size("words"), F.col("width")

    def min_over_lengths(metric: Callable[[Column, Column], Column]) -> Column:
        """Return the minimum of `metric(length, max_edits)` over the allowed span lengths."""

        def evaluate(length: Column) -> Column:
            return metric(length, F.floor(length * (1 - min_similarity) + _EPSILON))

        return F.array_min(
            F.transform(F.sequence(size, size + F.col("drift")), evaluate)
        ).cast("int")

    max_insertions = (F.floor(size / min_similarity + _EPSILON) - size).cast("int")
    exact_run_length = min_over_lengths(
        lambda length, edits: F.ceil((length - edits) / (edits + 1))
    )
    return (
        df.withColumns({"size": size, "vocabulary": F.array_distinct("words")})
        .withColumn("spelling", _encode_as_symbols("words"))
        .withColumn(
            "drift",
            F.when((size - 1) / size >= min_similarity, max_insertions).otherwise(0),
        )
        .withColumn("width", F.least(exact_run_length, F.lit(NGRAM_WORDS)))
        .withColumn(
            "least_votes",
            min_over_lengths(lambda length, edits: length + 1 - width * (edits + 1)),
        )
    )


def _encode_as_symbols(words_col: str) -> Column:
    """Encode words as a string with one symbol per word, using the template's `vocabulary`."""
    word_ids = F.transform(words_col, lambda word: F.array_position("vocabulary", word))
    symbols = F.transform(
        word_ids, lambda n: F.when(n > 0, _symbol(n - 1)).otherwise(_UNMATCHED)
    )
    return F.array_join(symbols, "")


def _symbol(index: Column) -> Column:
    """Build the character `_SYMBOLS[index]` from its three UTF-8 bytes."""
    code_point = index + _SYMBOLS.start
    high = F.shiftright(code_point, 12)
    middle = F.shiftright(code_point, 6) % 64
    low = code_point % 64
    return F.unhex(F.hex(0xE08080 + high * 0x10000 + middle * 0x100 + low)).cast(
        "string"
    )


def _sliding_windows(words: Column) -> Column:
    """Return a struct of `NGRAM_WORDS` consecutive words per position, null-padded at the end."""
    shifted = (
        F.slice(words, offset + 1, F.size(words)) for offset in range(NGRAM_WORDS)
    )
    return F.arrays_zip(
        *(words.alias(f"word_{offset}") for offset, words in enumerate(shifted))
    )


def _ngram_hash(width: int) -> Column:
    """Hash the first `width` words of `window`, or return null if it has too few."""
    words = [F.col(f"window.word_{offset}") for offset in range(width)]
    return F.when(words[-1].isNotNull(), F.xxhash64(*words))


def _template_ngrams(template_df: DataFrame) -> DataFrame:
    hashes = F.array(*(_ngram_hash(width) for width in range(1, NGRAM_WORDS + 1)))
    windows = template_df.select(
        "*", F.posexplode(_sliding_windows(F.col("words"))).alias("offset", "window")
    )
    return windows.select(
        "template",
        "width",
        "size",
        "drift",
        "least_votes",
        "offset",
        F.element_at(hashes, F.col("width")).alias("gram"),
        F.col("window").alias("wanted"),
    )


def _document_ngrams(docs: DataFrame, widths: Sequence[int], margin: int) -> DataFrame:
    """Return all n-grams of each width, with a `passage` that has `margin` words of context.

    Each document starts with a sentinel row at position -1 that has no real n-gram.
    """

    def build_passage(chunk_start: Column) -> Column:
        passage_start = F.greatest(chunk_start - margin, F.lit(0))
        return F.struct(
            chunk_start.alias("first"),
            F.slice("led", chunk_start + 2, PASSAGE_WORDS + NGRAM_WORDS - 1).alias(
                "own"
            ),
            passage_start.alias("passage_start"),
            F.slice("led", passage_start + 2, PASSAGE_WORDS + 2 * margin).alias(
                "passage"
            ),
        )

    tokenized = select_with_document_key(
        docs,
        led=F.array_prepend(tokenize_license_text(null_to_empty("text")), F.lit("")),
    )
    tokenized = tokenized.withColumn("n_words", (F.size("led") - 1).cast("long"))
    chunk_starts = F.sequence(F.lit(-1), F.size("led") - 2, F.lit(PASSAGE_WORDS))
    passages = tokenized.select(
        *DOCUMENT_KEY, "n_words", F.inline(F.transform(chunk_starts, build_passage))
    )
    chunk_windows = F.slice(_sliding_windows(F.col("own")), 1, PASSAGE_WORDS)
    windows = passages.select("*", F.posexplode(chunk_windows).alias("place", "window"))
    hashes = F.array(*map(_ngram_hash, widths or [NGRAM_WORDS]))
    return windows.withColumn("place", F.expr("first + place")).withColumn(
        "gram", F.explode(hashes)
    )


def _count_diagonal_votes(
    doc_ngrams: DataFrame, template_ngrams: DataFrame
) -> DataFrame:
    """Collect the votes for each diagonal, comparing words to rule out hash collisions.

    `stretch` holds the words from position `origin` and covers any matching span that touches
    the diagonal.
    """
    words_match = " AND ".join(
        f"(width <= {offset} OR window.word_{offset} = wanted.word_{offset})"
        for offset in range(NGRAM_WORDS)
    )
    context_words = F.expr(
        "slice(passage, origin - passage_start + 1, diagonal + size + drift - origin)"
    )
    return (
        doc_ngrams.join(F.broadcast(template_ngrams), "gram", "left")
        .filter(f"place < 0 OR template IS NOT NULL AND {words_match}")
        .withColumn("diagonal", F.expr("place - offset"))
        .withColumn("origin", F.expr("greatest(diagonal - drift, 0)"))
        .withColumn("stretch", context_words)
        .groupBy(*_MATCH_KEY, "drift", "least_votes", "diagonal", "origin", "stretch")
        .agg(F.collect_set("offset").alias("votes"))
    )


def _neighbour_window(position_col: str, radius: Column) -> WindowSpec:
    """Build a window per document and template over rows within `radius` on `position_col`."""
    # Frame bounds must be constant, so scale positions by each template's radius.
    return (
        Window.partitionBy(*_MATCH_KEY)
        .orderBy(F.col(position_col) / (radius + 0.5))
        .rangeBetween(-1, 1)
    )


def _select_candidate_diagonals(diagonals: DataFrame) -> DataFrame:
    """Keep diagonals that reach `least_votes` distinct votes together with their neighbours."""
    band_votes = F.collect_list("votes").over(
        _neighbour_window("diagonal", F.col("drift"))
    )
    return (
        diagonals.repartition(*DOCUMENT_KEY)
        .withColumn("band", band_votes)
        .filter(
            "template IS NULL OR size(array_distinct(flatten(band))) >= least_votes"
        )
    )


def _find_best_span(min_similarity: float) -> Column:
    """Find the most similar span of `found` that overlaps the diagonal's votes.

    The span is returned in a single-element array if it meets `min_similarity`.

    Uses a coarse-to-fine grid search over start and end positions. Moving either by one word
    changes the edit distance by at most one, so a grid point is pruned only if no nearby span can
    be the best.
    """
    origin, diagonal, size = map(F.col, ("origin", "diagonal", "size"))
    first_vote = diagonal + F.array_min("votes")
    last_vote = diagonal + F.array_max("votes")

    def build_span(start: Column, length: Column, edits: Column) -> Column:
        max_length = F.greatest(length, size)
        rank = -((max_length - edits) / max_length)
        return F.struct(
            rank.alias("rank"),
            length.alias("length"),
            start.alias("start"),
            edits.alias("edits"),
        )

    def score_point(point: Column) -> Column:
        encoded_words = F.col("found").substr(
            point["start"] - origin + 1, point["length"]
        )
        edits = F.levenshtein(encoded_words, "spelling")
        return let(
            edits, lambda edits: build_span(point["start"], point["length"], edits)
        )

    def get_neighbours(point: Column, step: Column) -> Column:
        def shift_bounds(direction: Column) -> Column:
            start = point["start"] + direction[0] * step
            end = point["start"] + point["length"] + direction[1] * step
            start = F.least(F.greatest(start, origin), last_vote)
            end = F.least(F.greatest(end, first_vote + 1), origin + F.length("found"))
            return F.struct(start.alias("start"), (end - start).alias("length"))

        return F.transform(
            F.lit([list(direction) for direction in product((-1, 0, 1), repeat=2)]),
            shift_bounds,
        )

    def refine_spans(spans: Column, step: Column) -> Column:
        def similarity_upper_bound(span: Column) -> Column:
            max_length = F.greatest(span["length"], size) + step - 1
            return (max_length - (span["edits"] - step + 1)) / max_length

        def prune_spans(ranked_spans: Column) -> Column:
            threshold = F.greatest(
                -F.get(ranked_spans, 0)["rank"], F.lit(min_similarity)
            )
            return F.filter(
                ranked_spans, lambda span: similarity_upper_bound(span) >= threshold
            )

        points = F.array_distinct(
            F.flatten(F.transform(spans, lambda span: get_neighbours(span, step)))
        )
        return let(F.sort_array(F.transform(points, score_point)), prune_spans)

    steps = F.filter(F.lit(_GRID_STEPS), lambda step: step <= 2 * F.col("drift"))
    fuzzy_match = F.slice(
        F.aggregate(steps, F.array(build_span(diagonal, size, size)), refine_spans),
        1,
        1,
    )
    exact_position = F.position(F.col("spelling"), F.col("found"))
    start = origin + exact_position - 1
    is_exact = (exact_position > 0) & (start <= last_vote) & (start + size > first_vote)
    return F.when(is_exact, F.array(build_span(start, size, F.lit(0)))).when(
        F.col("drift") > 0, fuzzy_match
    )


def _suppress_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Deduplicate spans and apply non-maximum suppression per document and template.

    A span is dropped if its overlap with a better one exceeds half the shorter span's length.
    """
    current = F.col("span")

    def suppresses_current(other: Column) -> Column:
        end = F.least(
            current["start"] + current["length"], other["start"] + other["length"]
        )
        overlap = end - F.greatest(current["start"], other["start"])
        return (other < current) & (
            2 * overlap > F.least(current["length"], other["length"])
        )

    return (
        spans.selectExpr(*_MATCH_KEY, "label", "base", "size + drift AS reach", "span")
        .distinct()
        .withColumn(
            "rivals",
            F.collect_list(current).over(
                _neighbour_window("span.start", F.col("reach"))
            ),
        )
        .filter(~F.exists("rivals", suppresses_current))
    )
