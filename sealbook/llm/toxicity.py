"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on normalized text."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sealbook.llm.columns import readable
from sealbook.llm.folding import TextNormalizer
from sealbook.llm.tasks import slice_batches

# Common English abusive terms by weight: threats, insults, and words that are often harmless.
ABUSIVE_TERMS = {
    2.0: "fuck you, go to hell, kill yourself, motherfuck*, piece of shit, son of a bitch",
    1.0: "asshole*, bastard*, bitch*, cretin*, dumbass*, fuck*, idiot*, imbecil*, jackass*, "
    "loser, losers, moron*, scum, scumbag*, shit, shitty, stupid, twat, wanker*",
    0.5: "clown, clowns, crap, damn, disgusting, dumb, freak, garbage, jerk, pathetic, shut up, "
    "trash, ugly, worthless",
}
# Allowlist of phrases in which those terms are harmless.
HARMLESS_PHRASES = (
    "circus clown, clown fish, dumb luck, freak accident*, garbage collect*, idiot proof, "
    "jerk chicken, knee jerk, pathetic fallacy, pond scum, soap scum, trash bag*, trash can, "
    "trash cans, ugly duckling, winners and losers"
)


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases. A trailing `*` makes a term a prefix match.

    Text is toxic when its total match weight reaches `allowance` plus 1 per `words_per_weight`
    words. Matches within any of the `exceptions` are ignored.
    """

    weights: Mapping[str, float] = field(
        default_factory=lambda: {
            t: w for w, terms in ABUSIVE_TERMS.items() for t in terms.split(", ")
        }
    )
    exceptions: tuple[str, ...] = tuple(HARMLESS_PHRASES.split(", "))
    allowance: float = 1.0
    words_per_weight: int = 1_000

    def limit(self, n_words: int) -> float:
        """Return the weight threshold at which a text of `n_words` words is toxic."""
        return self.allowance + n_words / self.words_per_weight


class Matcher:
    """An Aho-Corasick matcher for a lexicon, built once per task."""

    def __init__(self, lexicon: Lexicon):
        self._folder = TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        sorted_terms = sorted(lexicon.weights.items(), key=lambda entry: entry[::-1])
        for term, weight in [
            *sorted_terms,
            *((term, None) for term in lexicon.exceptions),
        ]:
            normalized = self._folder.fold(term)
            if normalized.strip():
                pattern = normalized.rstrip() if term.endswith("*") else normalized
                self._automaton.add_word(pattern, (len(pattern), weight, term))
        self._automaton.make_automaton()

    def match(self, text: str) -> tuple[list[tuple[float, str]], int]:
        """Return the (weight, term) matches and word count of the highest-weight text variant."""
        variants = self._folder.readings(text)
        results = (
            (self._matches(variant), variant.count(" ") - 1) for variant in variants
        )
        return max(results, key=lambda result: total_weight(result[0]))

    def _matches(self, normalized: str) -> list[tuple[float, str]]:
        """Return the highest-weight match at each start position, excluding allowlisted phrases."""
        best_by_start: dict[int, tuple[float, str]] = {}
        allowlisted_offsets: set[int] = set()
        for end, (length, weight, term) in (
            self._automaton.iter(normalized) if self._automaton else ()
        ):
            start = end + 1 - length
            if weight is None:
                allowlisted_offsets.update(range(start, end))
            else:
                best_by_start[start] = max(
                    (weight, term), best_by_start.get(start, (weight, term))
                )
        return [
            match
            for start, match in best_by_start.items()
            if start not in allowlisted_offsets
        ]


def total_weight(matches: Iterable[tuple[float, str]]) -> float:
    """Return the sum of the match weights."""
    return sum(weight for weight, _ in matches)


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Return a struct of the toxicity `score` and the sorted, comma-separated matched `terms`.

    The score is `weight / (weight + limit)`: 0 with no matches, and 0.5 at the lexicon's limit.
    """

    @F.arrow_udf("score double, terms string")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(lexicon)

        def score_text(text: str | None) -> tuple[float, str]:
            matches, n_words = matcher.match(text or "")
            weight = total_weight(matches)
            score = weight / (weight + lexicon.limit(n_words)) if weight > 0 else 0.0
            return score, ",".join(sorted({term for _, term in matches}))

        arrow_type = pa.struct({"score": pa.float64(), "terms": pa.string()})
        for texts in slice_batches(batches):
            yield pa.array(map(score_text, texts.to_pylist()), arrow_type)

    return score_batches(text)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return `doc_id`, `score`, `predicted` (1 if score >= 0.5) and matched `terms` for each row.

    Null or empty text scores 0, and long text is not truncated. Rows are scored independently,
    including duplicates and those with a null id. Other columns are ignored, and empty input
    returns an empty result.
    """
    scored = docs.select("doc_id", toxicity(readable("text"), lexicon).alias("scored"))
    return scored.selectExpr(
        "doc_id",
        "scored.score",
        "int(scored.score >= 0.5) AS predicted",
        "scored.terms",
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Filter out rows that `score_toxicity` predicts to be toxic, preserving all columns."""
    return docs.filter(toxicity(readable("text"), lexicon)["score"] < 0.5)
