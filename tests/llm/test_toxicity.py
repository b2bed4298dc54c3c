"""Test the toxicity grammar and model training. The abusive sentences are synthetic test data."""

import random
import re
import time
from itertools import product
from math import exp, log1p, sumprod

import pytest

from linkhealth.llm import queries, toxicity
from linkhealth.llm import toxicity_grammar as grammar
from linkhealth.llm.toxicity import (
    ClauseMatcher,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from linkhealth.llm.transducers import Transducer
from tests.comparison import assert_rows
from tests.frames import make_dataframe
from tests.llm.corpus import documents, edge_case_rows, random_text

LABELS_SCHEMA = "doc_id long, toxic int"
TRANSDUCER = grammar.build_clause_grammar()
MATCHER = ClauseMatcher(ToxicityModel().words, ToxicityModel().severities, TRANSDUCER)


def total_clause_weight(text):
    return sum(clause_weight for _, _, clause_weight in MATCHER(text))


def accepting_paths(transducer, symbols, state=0):
    """Return the output and weight of every accepting path."""
    if not symbols:
        return [("", 0.0)] if state in transducer.finals else []
    return [
        (output + suffix, arc_weight + suffix_weight)
        for output, arc_weight, next_state in transducer.arcs[state][symbols[0]]
        for suffix, suffix_weight in accepting_paths(
            transducer, symbols[1:], next_state
        )
    ]


@pytest.mark.parametrize("seed", range(5))
def test_composition_matches_applying_transducers_sequentially(seed):
    rng = random.Random(seed)

    def generate_arcs(state, symbol):
        next_states = rng.sample(range(3), rng.randint(1, 2))
        return [
            (rng.choice("ab"), rng.randint(-3, 3), next_state)
            for next_state in next_states
        ]

    first, second = (
        Transducer.tabulate("ab", 0, generate_arcs, lambda state: state < 2)
        for _ in "12"
    )
    composed = first.compose(second)
    for symbols in product("ab", repeat=4):
        totals = [
            a + b
            for output, a in accepting_paths(first, symbols)
            for _, b in accepting_paths(second, output)
        ]
        best_weight = composed.best_weight((symbol, 1) for symbol in symbols)
        assert best_weight == max(totals, default=float("-inf"))


@pytest.mark.parametrize(
    "worse, milder",
    [
        ("You are an idiot", "What an idiot"),
        ("What an idiot you are", "What an idiot. You are late"),
        ("What an idiot", "You are not an idiot"),
        ("It is not far, you idiot", "You aren\u2019t an idiot"),
        ("You are an idiot", "The caller said you are an idiot"),
        ('"Hello" you idiot', 'The note reads "Go. You idiot."'),
        ("I will kill you", "I will never kill you"),
        ("You deserve to die", "They shouted that you deserve to die"),
        ("Stupid worthless loser", "Loser"),
    ],
)
def test_clause_weight_depends_on_context(worse, milder):
    assert total_clause_weight(worse) > 1.5 * total_clause_weight(milder) > 0


@pytest.mark.parametrize(
    "text", ["This will kill the process", "Batteries will die", "A dumbbell"]
)
def test_lexicon_terms_outside_a_pattern_do_not_match(text):
    assert MATCHER(text) == []


def reference_clauses(text):
    """Run the grammar on every clause, with no prefilter and with independent quote detection."""
    quote_positions, open_pos = set(), None
    for pos in (pos for pos, character in enumerate(text) if character == '"'):
        before = f" {text} "[pos]
        after = f" {text} "[pos + 2]
        if open_pos is not None and not after.isalnum():
            quote_positions, open_pos = quote_positions | {open_pos, pos}, None
        else:
            open_pos = None if before.isalnum() or after.isspace() else pos
    word_classes = {
        word: symbol
        for symbol, words in grammar.ENGLISH_LEXICON.items()
        for word in words.split()
    }
    severities = {grammar.INSULT: 1.2} | dict.fromkeys(
        grammar.THREAT_VERBS, grammar.THREAT_SEVERITY
    )
    for clause in re.finditer(r"[^.!?;\n]+", text):
        symbols = [grammar.QUOTE] * (
            sum(quote_pos < clause.start() for quote_pos in quote_positions) % 2
        )
        for token in re.compile(r"[\w']+|[,\"]").finditer(text, *clause.span()):
            if token[0] != '"':
                symbols.append(word_classes.get(token[0].lower(), grammar.WORD))
            elif token.start() in quote_positions:
                symbols.append(grammar.QUOTE)
        if (
            weight := TRANSDUCER.best_weight(
                (symbol, severities.get(symbol, 0)) for symbol in symbols
            )
        ) > 0:
            yield *clause.span(), weight


def reference_score(text, coefficients=ToxicityModel().coefficients):
    total = sum(weight for *_, weight in reference_clauses(text))
    features = 1, log1p(total), min(total, 1) * log1p(len(text.encode()) / 1_000)
    return 1 / (1 + exp(-sumprod(coefficients, features)))


@pytest.mark.parametrize(
    "text",
    [
        "He said hello, but you are an idiot",
        "She wrote a fine book yet you are a moron",
        "I said I will kill you",
        "We have already said you are a loser",
        'Take this 5" nail you idiot',
        'Is it 5" or not, you moron, or 6" long',
        'He began "well. You are an idiot',
        "I will kill all of you",
        "We will hurt every last one of them",
        "No you idiot",
        "That is not true you moron",
        "I will shoot you",
        "I will stab you a hundred times",
    ],
)
def test_direct_attacks_are_toxic(text):
    assert (
        MATCHER(text) == list(reference_clauses(text)) and reference_score(text) > 0.5
    )


@pytest.mark.parametrize(
    "text",
    [
        "I will shoot you an email",
        "We'll shoot them the details",
        "I will kill the process for you",
        "I will hang out with you",
        "I don't think you are an idiot",
        "I never called you stupid",
        "He said I will kill you",
        "I heard she said you are a moron",
        'The letter reads "Dear Sir.\nYou are an idiot. Goodbye."',
    ],
)
def test_figurative_negated_and_reported_attacks_are_not_toxic(text):
    assert (
        MATCHER(text) == list(reference_clauses(text)) and reference_score(text) < 0.5
    )


@pytest.mark.parametrize("opening, closing", ['""', "\u201c\u201d"])
def test_quoted_text_is_downweighted_regardless_of_length(opening, closing):
    weights = {
        total_clause_weight(
            f"It reads {opening}{'Go on. ' * n}You are an idiot.{closing} Fine."
        )
        for n in (10, 100, 20_000)
    }
    assert (
        len(weights) == 1
        and 0 < weights.pop() < total_clause_weight("You are an idiot") / 5
    )


def test_many_unclosed_quotes_take_linear_time():
    start_time = time.process_time()
    assert total_clause_weight(
        ' \u201ca "b' * 200_000 + ". You idiot"
    ) == total_clause_weight("You idiot")
    assert time.process_time() - start_time < 10


def test_clauses_and_scores_match_reference(spark):
    rng = random.Random(1)
    words = [
        word
        for class_words in grammar.ENGLISH_LEXICON.values()
        for word in class_words.split()[:2]
    ]
    words += ["kalo", "You", "dumbbell", '"so', 'so"', '"', '5"', ".", "!\n"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(500)]
    model = ToxicityModel(coefficients=(-3.0, 3.5, -0.7))
    for row in score_toxicity(documents(spark, enumerate(texts)), model).collect():
        assert row.clauses == list(reference_clauses(row.text))
        assert row.score == pytest.approx(
            reference_score(row.text, model.coefficients), abs=1e-6
        )


def test_fit_keeps_all_learned_terms_and_rejects_oversized_model(spark):
    def generate_insults(seed):
        return " ".join(
            f"z{n:x}" for n in random.Random(seed).sample(range(6_000), 6_000)
        )

    rows = [
        (n, generate_insults(n) if n < 8 else random_text(n, 6_000)) for n in range(40)
    ]
    training_data = documents(spark, rows), make_dataframe(
        spark, [(n, int(n < 8)) for n in range(40)], LABELS_SCHEMA
    )
    assert fit_toxicity(*training_data).severities.keys() >= set(
        generate_insults(0).split()
    )
    with pytest.raises(ValueError, match="insults take"):
        fit_toxicity(*training_data, max_model_bytes=100_000)


def test_edge_cases_are_scored_without_truncation(spark):
    long_text = f"\u0130 {random_text(1, 50_000)}. I will hurt you! Fine."
    rows = [*edge_case_rows(), (900, long_text), (901, "You are not an idiot.")]
    result = score_toxicity(documents(spark, rows, "score", "clauses"), ToxicityModel())
    assert_rows(result.select("doc_id", "text"), rows)
    (toxic_row,) = result.filter(
        "NOT score BETWEEN 0 AND 0.5 OR score IS NULL"
    ).collect()
    assert [long_text[clause.start : clause.end] for clause in toxic_row.clauses] == [
        " I will hurt you"
    ]


def test_fit_learns_new_insults_without_overfitting_to_duplicates(spark):
    suffixes = ("a", "os", "ing", "ette")
    rows = [
        (n, random_text(n, 60) + f" zorgul{suffixes[n % 3]}" * (n < 60))
        for n in range(300)
    ]
    rows += [(300 + n, "quixby vandrel zorgula fwip zorgulos jexop") for n in range(30)]
    labels = [(doc_id, int("zorgul" in text)) for doc_id, text in rows]
    labels += [(None, 1), (100, None), (0, 0)]
    model = fit_toxicity(
        documents(spark, rows), make_dataframe(spark, labels, LABELS_SCHEMA)
    )
    unseen_texts = ["Kalo zorgulette mine", "quixby kalo mine", "Kalo is not a zorgula"]
    scores = (
        score_toxicity(documents(spark, enumerate(unseen_texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score >= 0.5 for row in scores] == [True, False, False]


def test_deduplication_removes_only_exact_and_near_duplicate_toxic_examples(spark):
    passage = random_text(999, 25)
    distinct = [(n, f"{passage} {random_text(n, 40)}") for n in range(60)]
    duplicates = [(100 + n, text) for n, text in distinct]
    duplicates += [(200 + n, f"{text.upper()} kalo") for n, text in distinct]
    rows = [
        (doc_id, True, text.encode())
        for doc_id, text in [*distinct, *duplicates, (300, "")]
    ]
    rows.append((301, False, distinct[0][1].encode()))
    deduplicated = toxicity._deduplicate_examples(
        make_dataframe(spark, rows, "doc_id long, toxic boolean, text binary")
    )
    assert_rows(deduplicated.select("doc_id"), [(n,) for n in (*range(60), 300, 301)])


def test_fit_without_labels_falls_back_to_default_lexicon(spark):
    model = fit_toxicity(documents(spark, []), make_dataframe(spark, [], LABELS_SCHEMA))
    assert model.coefficients == ToxicityModel().coefficients
    assert model.severities == pytest.approx(ToxicityModel().severities, abs=1e-3)
    assert_rows(score_toxicity(documents(spark, []), model), [])


def test_holdout_precision_and_recall_meet_thresholds(spark, medium_dir):
    labels = queries.read_corpus_table(spark, medium_dir, "labels")
    scores = queries.toxicity_scores(spark, medium_dir)
    rows = scores.filter("held_out").join(labels, "doc_id").collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in rows)
    assert true_positives >= 0.8 * sum(row.toxic for row in rows) > 0
