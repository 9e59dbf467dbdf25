"""Unsupervised Fellegi-Sunter model for the probability that two master rows are the same person.

See Fellegi and Sunter, "A Theory for Record Linkage" (JASA 1969). Each pair has an agreement level for each of
five fields. The u-probabilities (level frequencies among non-matches) are estimated from random pairs. The
m-probabilities (level frequencies among matches) and the number of matches are learned by expectation-maximisation.
"""

import logging
import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, lag, lit, pmod, struct, xxhash64

from tallyhouse.operators.lookup import lookup_join
from tallyhouse.plans.identity.candidates import generate_candidate_pairs
from tallyhouse.plans.identity.clusters import normalize_identifiers
from tallyhouse.sources.workspace import materialize

log = logging.getLogger(__name__)

# Initial m-probabilities, by field and agreement level.
FIRST_GUESS = {
    "first_name": {"same": 0.7, "close": 0.27, "different": 0.03},
    "last_name": {"same": 0.7, "close": 0.25, "different": 0.05},
    "idcard": {"same": 0.5, "close": 0.05, "different": 0.45},
    "login_account": {"same": 0.4, "different": 0.6},
    "unit": {"same": 0.3, "close": 0.2, "different": 0.5},
}
_GUESS_WEIGHT = 5.0
_TOLERANCE, _MOST_STEPS = 1e-9, 10_000

AgreementPattern = tuple[str | None, ...]


@dataclass(frozen=True)
class MatchModel:
    """Prior log odds that a random pair matches, and an additive match weight per field and agreement level."""

    prior: float
    weights: Mapping[str, Mapping[str, float]]

    def probability_of(self, pattern: AgreementPattern) -> float:
        """Return the match probability for an agreement pattern. Missing fields contribute zero weight."""
        evidence = (
            self.weights[name].get(level, 0.0)
            for name, level in zip(FIRST_GUESS, pattern, strict=True)
        )
        return 1 / (1 + math.exp(-self.prior - sum(evidence)))

    def probability(self) -> Column:
        """Return the match probability as an expression over the output columns of :func:`compare_pairs`."""
        terms = [f"{self.prior:.17e}"]
        for name, level_weights in self.weights.items():
            cases = " ".join(
                f"WHEN '{level}' THEN {weight:.17e}"
                for level, weight in level_weights.items()
            )
            terms.append(f"CASE {name} {cases} ELSE 0 END")
        return expr(f"1 / (1 + exp(-({' + '.join(terms)})))")


def score_match_candidates(master: DataFrame) -> DataFrame:
    """Return candidate pairs for review, with their ``match_probability`` and per-field agreement levels.

    Each row is paired with its highest-scoring candidate (smallest code on ties) and with the first record for each
    key it shares. Even the most common name therefore adds only one or two pairs per record.
    """
    people = materialize(profiles(master), "profiles")
    pairs = materialize(
        compare_pairs(candidate_pairs(people), "leads"), "candidate-pairs"
    )
    probability = (
        fit_match_model(people, pairs).probability().alias("match_probability")
    )
    scored = pairs.select(
        struct("officer_code", "other_code", probability, *FIRST_GUESS).alias("pair"),
        "leads",
    )
    stack_expr = "stack(2, pair.officer_code, pair.other_code, pair.other_code, pair.officer_code) AS (code, partner)"
    best_pair = expr("min_by(pair, (-pair.match_probability, partner)) AS pair")
    best_matches = scored.selectExpr("pair", stack_expr).groupBy("code").agg(best_pair)
    return (
        best_matches.select("pair.*")
        .union(scored.filter("leads").select("pair.*"))
        .distinct()
    )


def fit_match_model(people: DataFrame, compared_pairs: DataFrame) -> MatchModel:
    """Fit the model from the profiles and the :func:`compare_pairs` output for their candidate pairs."""
    row_count = people.count()
    random_pairs = compare_pairs(_sample_random_pairs(people, row_count))
    return fit(
        _count_patterns(compared_pairs),
        _count_patterns(random_pairs),
        math.comb(row_count, 2),
    )


def profiles(master: DataFrame) -> DataFrame:
    """Select and normalize the comparison columns.

    Names are lowercased and stripped of whitespace, punctuation, invisible characters and combining accents.
    """
    names = (
        expr(
            rf"nullif(regexp_replace(lower({name}), r'[\s\p{{P}}\p{{Cf}}\u0300-\u036f]', ''), '') AS {name}"
        )
        for name in ("first_name_en", "last_name_en", "first_name_th", "last_name_th")
    )
    keys = (value.alias(name) for name, value in normalize_identifiers().items())
    return master.select(
        "officer_code", *names, *keys, "faculty_code", "department_code"
    )


def candidate_pairs(people: DataFrame) -> DataFrame:
    """Return profiles ``a`` and ``b`` per candidate pair; ``leads`` marks ``b`` as a shared key's first record."""
    pairs = materialize(generate_candidate_pairs(people), "candidate-links")
    for join_key, side, other_key in (
        ("officer_code", "a", "other_code"),
        ("other_code", "b", "officer_code"),
    ):
        profile = people.selectExpr(
            f"officer_code AS {join_key}", f"struct(*) AS {side}"
        )
        pairs = lookup_join(pairs, profile, [join_key], spread_by=other_key)
    return pairs.select("a", "b", "leads")


def compare_pairs(pairs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the codes of ``a`` and ``b`` and each field's agreement level, or null if it cannot be compared.

    The Thai and English names are largely transliterations of each other, so they are compared as one field.
    """

    def name_agreement_sql(name: str) -> str:
        exact_conditions = [
            f"a.{name}_{script} = b.{name}_{script}" for script in ("en", "th")
        ]
        fuzzy_conditions = [
            f"levenshtein(a.{name}_{script}, b.{name}_{script}, 1) >= 0"
            for script in ("en", "th")
        ]
        return _agreement_level_sql(
            name,
            same=f"least({', '.join(exact_conditions)})",
            close=" OR ".join(fuzzy_conditions),
        )

    return pairs.selectExpr(
        "a.officer_code",
        "b.officer_code AS other_code",
        name_agreement_sql("first_name"),
        name_agreement_sql("last_name"),
        _agreement_level_sql(
            "idcard",
            same="a.idcard = b.idcard",
            close="levenshtein(a.idcard, b.idcard, 2) >= 0",
        ),
        _agreement_level_sql(
            "login_account", same="a.login_account = b.login_account", close="false"
        ),
        _agreement_level_sql(
            "unit",
            same="a.department_code = b.department_code",
            close="a.faculty_code = b.faculty_code",
        ),
        *passthrough_cols,
    )


def fit(
    candidates: Mapping[AgreementPattern, int],
    strangers: Mapping[AgreementPattern, int],
    all_pairs: int,
) -> MatchModel:
    """Run expectation-maximisation on pair counts per pattern, treating non-candidate pairs as non-matches."""
    u_probs = _estimate_level_probabilities(strangers, weight_of_guess=1.0)
    matches = {pattern: count / 2 for pattern, count in candidates.items()}
    m_probs = FIRST_GUESS
    for _ in range(_MOST_STEPS):
        expected_matches = sum(matches.values())
        model = MatchModel(
            prior=math.log(
                (expected_matches + 0.5) / (all_pairs - expected_matches + 0.5)
            ),
            weights={
                name: {
                    level: math.log(m_prob / u_probs[name][level])
                    for level, m_prob in level_probs.items()
                }
                for name, level_probs in m_probs.items()
            },
        )
        previous = matches
        matches = {
            pattern: count * model.probability_of(pattern)
            for pattern, count in candidates.items()
        }
        if all(
            abs(matches[pattern] - previous[pattern]) <= _TOLERANCE * count
            for pattern, count in candidates.items()
        ):
            break
        m_probs = _estimate_level_probabilities(matches, _GUESS_WEIGHT)
    else:
        log.warning("the match model has not converged after %d steps", _MOST_STEPS)
    return model


def _agreement_level_sql(name: str, same: str, close: str) -> str:
    return f"CASE WHEN {same} THEN 'same' WHEN {close} THEN 'close' WHEN NOT {same} THEN 'different' END AS {name}"


def _sample_random_pairs(people: DataFrame, row_count: int) -> DataFrame:
    """Sample about one pair per person by pairing adjacent rows in hash order, in buckets of roughly 100 rows."""
    code_hash = xxhash64("a.officer_code")
    window = Window.partitionBy(pmod(code_hash, lit(row_count // 100 + 1))).orderBy(
        code_hash
    )
    return (
        people.selectExpr("struct(*) AS a")
        .withColumn("b", lag("a").over(window))
        .filter("b IS NOT NULL")
    )


def _count_patterns(pairs: DataFrame) -> dict[AgreementPattern, int]:
    """Count pairs per agreement pattern. Collects fewer than 1,000 rows regardless of input size."""
    counts = pairs.groupBy(*FIRST_GUESS).count().collect()
    return {tuple(levels): count for *levels, count in sorted(counts, key=str)}


def _estimate_level_probabilities(
    pattern_counts: Mapping[AgreementPattern, float], weight_of_guess: float
) -> dict[str, dict[str, float]]:
    """Estimate each field's level probabilities, smoothed towards ``FIRST_GUESS`` so that none is zero."""
    probabilities = {}
    for i, (name, initial_probs) in enumerate(FIRST_GUESS.items()):
        counts = Counter(
            {level: weight_of_guess * prob for level, prob in initial_probs.items()}
        )
        for pattern, count in pattern_counts.items():
            if pattern[i] is not None:
                counts[pattern[i]] += count
        probabilities[name] = {
            level: count / counts.total() for level, count in counts.items()
        }
    return probabilities
