"""Test I-Match fingerprints against term sets computed in plain Python."""

from collections import Counter, defaultdict
from itertools import combinations
from math import floor, log

import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit, pmod

from linkhealth.llm.imatch import (
    SUBSET_FRACTIONS,
    add_fingerprints,
    likeness,
    select_lexicon,
)
from tests.comparison import assert_rows, row_multiset
from tests.frames import final_plan, make_dataframe
from tests.llm.corpus import documents, edge_case_rows, random_text

CORPUS = [(100 + n, random_text(n, 150)) for n in range(200)]


def extract_terms(text):
    return frozenset(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


def test_first_signatures_match_iff_lexicon_terms_match(spark):
    text = CORPUS[0][1]
    variants = [
        text.upper(),
        " ".join(reversed(text.split())),
        f"{text} ka unheard",
        text[:400],
    ]
    rows = [*edge_case_rows(), *CORPUS, *enumerate(variants, 900)]
    doc_freqs = Counter(term for _, text in rows for term in extract_terms(text))
    lexicon_terms = {term for term, count in doc_freqs.items() if 2 <= count <= 20}

    docs = documents(spark, rows, "terms", "row", "fingerprint", "digest")
    lexicon = select_lexicon(docs, log(len(rows) / 20), log(len(rows) / 2))
    assert lexicon.count() == len(lexicon_terms)
    result = add_fingerprints(docs, lexicon)
    assert result.columns == ["doc_id", "text", "terms", "row", "digest", "fingerprint"]
    assert_rows(result.select("doc_id", "text"), rows)
    actual = result.collect()
    keyed_signatures = [
        (
            extract_terms(row.text) & lexicon_terms or row.text or "",
            row.fingerprint.split(),
        )
        for row in actual
    ]
    for (key_a, signatures_a), (key_b, signatures_b) in combinations(
        keyed_signatures, 2
    ):
        assert (
            (key_a == key_b)
            == (signatures_a[0] == signatures_b[0])
            == (signatures_a == signatures_b)
        )
    assert_rows(
        add_fingerprints(docs, lexicon, broadcast_terms=0), row_multiset(result)
    )


def test_term_subsets_and_similarity_match_python_reference(spark):
    doc_freqs = Counter(term for _, text in CORPUS for term in extract_terms(text))
    lexicon_terms = {
        term for term, count in doc_freqs.items() if 10 * count <= len(CORPUS)
    }
    sample_hashes_col = array(
        *(pmod(F.hash(F.hash("term"), lit(seed)), 2**16) for seed in range(4))
    )
    hashed_df = make_dataframe(spark, zip(doc_freqs), "term string").select(
        "term", F.hash("term"), sample_hashes_col
    )
    subsets_by_term = {
        term: ["all", str(floor(-10 * log((term_hash + 0.5) / 2**32 + 0.5)))]
        + [
            f"r{n}"
            for n, fraction in enumerate(SUBSET_FRACTIONS)
            if sample_hashes[n] < int(fraction * 2**16)
        ]
        for term, term_hash, sample_hashes in hashed_df.collect()
    }

    def build_subsets(text):
        terms = extract_terms(text)
        subsets = defaultdict(set)
        for term in (
            terms
            if 2 * len(terms & lexicon_terms) <= len(terms)
            else terms & lexicon_terms
        ):
            for name in subsets_by_term[term]:
                subsets[name if term in lexicon_terms else f"s{name}"].add(term)
        return subsets

    rare_terms_text = " ".join(sorted(lexicon_terms)[:60])
    texts = [" ".join(text.split()[:40]) for _, text in CORPUS[:20]]
    pairs = [
        (text, f"{text} {suffix}")
        for text in texts
        for suffix in ("ka", texts[0], rare_terms_text)
    ]
    pairs_df = make_dataframe(spark, pairs, "a string, b string")
    lexicon = select_lexicon(documents(spark, CORPUS))
    fingerprinted_df = add_fingerprints(
        add_fingerprints(pairs_df, lexicon, "a", "of_a"), lexicon, "b", "of_b"
    )
    for row in fingerprinted_df.withColumn(
        "likeness", likeness("of_a", "of_b")
    ).collect():
        a, b = build_subsets(row.a), build_subsets(row.b)
        assert {
            signature.partition(":")[0] for signature in row.of_b.split()
        } == b.keys()
        names = [
            name
            for name in a.keys() | b.keys()
            if name[0] != "s" or "sall" in a.keys() & b
        ]
        assert row.likeness == sum(a.get(name) == b.get(name) for name in names) / len(
            names
        )


def test_similarity_decreases_with_edit_size(spark):
    lexicon = select_lexicon(documents(spark, CORPUS))
    pairs = [
        (
            n_edited,
            text,
            " ".join([*text.split()[n_edited:], random_text(doc_id + 900, n_edited)]),
        )
        for doc_id, text in CORPUS
        for n_edited in (0, 2, 20, 75, 150)
    ]
    pairs_df = make_dataframe(
        spark, pairs, "n_edited int, text string, edited string"
    ).repartition(2)
    fingerprinted_df = add_fingerprints(
        add_fingerprints(pairs_df, lexicon), lexicon, "edited", "other"
    )
    means_df = fingerprinted_df.groupBy("n_edited").agg(
        avg(likeness("fingerprint", "other"))
    )
    plan = final_plan(means_df)
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Join", "from_json")
    )
    means = dict(means_df.collect())
    assert (
        1
        == means[0]
        > means[2]
        > 0.7
        > means[20]
        > 0.3
        > means[75]
        > 0.1
        > 0.01
        > means[150]
    )


def test_detects_near_duplicates_when_group_is_one_third_of_corpus(spark):
    text = random_text(7, 150)
    unrelated = CORPUS[0][1]
    words = text.split()
    variants = [
        text.upper(),
        " ".join(["unheard", *words[1:]]),
        " ".join([*words[:75], *unrelated.split()[:75]]),
        unrelated,
    ]
    docs = documents(spark, [*enumerate([*variants, *[text] * 102], 900), *CORPUS])
    lexicon = select_lexicon(docs)
    pairs_df = documents(spark, enumerate(variants)).withColumn("copied", lit(text))
    pairs_df = add_fingerprints(pairs_df, lexicon, "copied", "other")
    fingerprinted_df = add_fingerprints(pairs_df, lexicon)
    actual = sorted(
        fingerprinted_df.select("doc_id", likeness("fingerprint", "other")).collect()
    )
    uppercase_score, one_edit_score, half_edited_score, unrelated_score = (
        score for _, score in actual
    )
    assert (
        1
        == uppercase_score
        > one_edit_score
        > 0.7
        > half_edited_score
        > 0.05
        > unrelated_score
    )
    assert_rows(
        add_fingerprints(pairs_df, lexicon, broadcast_terms=0),
        row_multiset(fingerprinted_df),
    )


def test_edit_triggering_secondary_lexicon_has_no_extra_penalty(spark):
    lexicon = select_lexicon(documents(spark, [(0, "red green blue"), *CORPUS]))
    pair = ("red green blue ka lo", "red green blue ka lo mi")
    pairs_df = add_fingerprints(
        make_dataframe(spark, [pair], "text string, edited string"), lexicon
    )
    fingerprinted_df = add_fingerprints(pairs_df, lexicon, "edited", "other")
    assert_rows(fingerprinted_df.select(likeness("fingerprint", "other")), [(1.0,)])


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert_rows(add_fingerprints(docs, select_lexicon(docs)), [])
