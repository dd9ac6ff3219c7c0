"""Tests for catalogue search, checked against brute-force BM25 scoring of every product for every query."""

import math
import random
import unicodedata
from collections import Counter, defaultdict
from itertools import groupby
from urllib.parse import parse_qsl

from tallyhouse.operators.retrieval import (
    compute_term_bounds,
    find_candidate_items,
    build_inverted_index,
)
from tallyhouse.plans.catalogue.searches import search_catalogue, suggest_spellings
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.workspace import Scratch
from tests.support import assert_same_rows, write_input_file, collect_rows, run_sql
from tests.test_joins import reference_closest_word


def words(text):
    normalized = unicodedata.normalize("NFKC", text or "").lower()
    return [
        "".join(chars)
        for is_word, chars in groupby(
            normalized, lambda c: unicodedata.category(c)[0] in "LN"
        )
        if is_word
    ]


def brute_force_search(data_dir):
    products = collect_rows(
        run_sql("SELECT product_id, title, description FROM products", data_dir)
    )
    term_freqs = {
        product: Counter(words(title) + words(description))
        for product, title, description in products
    }
    doc_lengths = {product: freqs.total() for product, freqs in term_freqs.items()}
    doc_freqs = Counter(word for freqs in term_freqs.values() for word in freqs)
    avg_length = sum(doc_lengths.values()) / len(term_freqs)
    events_by_query = defaultdict(set)
    for event_id, url in collect_rows(
        run_sql("SELECT event_id, page_url FROM activity_log", data_dir)
    ):
        for name, value in parse_qsl((url or "").partition("#")[0].partition("?")[2]):
            if name == "q" and words(value):
                events_by_query[" ".join(words(value))].add(event_id)

    def compute_bm25(word, product):
        tf = term_freqs[product][word]
        idf = math.log(
            1 + (len(term_freqs) - doc_freqs[word] + 0.5) / (doc_freqs[word] + 0.5)
        )
        return idf * 2.2 * tf / (tf + 0.3 + 0.9 * doc_lengths[product] / avg_length)

    for query, event_ids in events_by_query.items():
        matched_terms = {
            product: set(query.split(" ")) & freqs.keys()
            for product, freqs in term_freqs.items()
        }
        scores = {
            product: sum(compute_bm25(word, product) for word in terms)
            for product, terms in matched_terms.items()
            if terms
        }
        top_products = sorted(
            scores, key=lambda product: (-round(scores[product], 6), product)
        )[:10]
        ranked = [
            (query, rank, len(event_ids), product, scores[product])
            for rank, product in enumerate(top_products, 1)
        ]
        yield from ranked or [(query, 0, len(event_ids), None, None)]


def test_search_matches_brute_force_on_sample_data(spark, samples):
    data_dir = str(samples / "sf0.01")
    assert_same_rows(search_catalogue(spark, data_dir), brute_force_search(data_dir))


def test_search_handles_common_terms_ties_and_edge_case_urls(
    spark, at_both_sizes, tmp_path
):
    rng = random.Random(1)
    vocabulary = [f"w{n}" for n in range(60)]

    def random_phrase(max_words, separator):
        return separator.join(
            rng.choices(
                vocabulary, [1 / n for n in range(1, 61)], k=rng.randint(1, max_words)
            )
        )

    texts = [
        (random_phrase(3, " "), rng.choice([None, random_phrase(40, ", ")]))
        for _ in range(300)
    ] + [("w0 twin", None)] * 40
    texts += [(None, None), ("", "!"), ("CAFÉ ﬁn", "Ｗ1 ½ ΟΔΟΣ"), ("end", "start")]
    # The malformed percent-encodings are synthetic test cases.
    urls = [
        None,
        "/?q=",
        "/?q",
        "/?q=%21",
        "/#?q=w1",
        "/?Q=w1&qq=w2",
        "/?q=w1&q=W1&q=w2#w3",
        "/?%71=twin+twin",
    ]
    urls += ["/?q=caf%C3%A9", "/?q=fin%FFw1%", "/?q=%2577", "/?q=endstart", "/?q=οδος"]
    urls += [
        "/?q=" + "+".join(vocabulary),
        *(f"/s?page=2&q={random_phrase(5, '+')}" for _ in range(200)),
    ]
    events = [{"event_id": n, "page_url": url} for n, url in enumerate(urls)]
    write_input_file(
        tmp_path,
        "products",
        [
            {"product_id": n, "title": t, "description": d}
            for n, (t, d) in enumerate(texts)
        ],
    )
    write_input_file(tmp_path, "activity_log", events + events[:20])
    assert_same_rows(
        search_catalogue(spark, str(tmp_path), str(tmp_path / "store")),
        brute_force_search(tmp_path),
    )
    index_df = (
        StoredTable(spark, str(tmp_path / "store" / "index"))
        .read()
        .select("item", "word")
    )
    assert_same_rows(
        index_df,
        {(n, word) for n, (t, d) in enumerate(texts) for word in words(t) + words(d)},
    )


def test_term_in_every_document_is_pruned_from_candidate_generation(spark):
    documents_df = spark.createDataFrame(
        [(n, ["the", f"w{n % 50}"]) for n in range(1000)],
        "id long, words array<string>",
    )
    queries_df = spark.createDataFrame(
        [(n, ["the", f"w{n}"]) for n in range(50)], "id long, words array<string>"
    )
    with Scratch(spark, "test") as scratch:
        index_df = scratch.save(build_inverted_index(documents_df, scratch))
        terms_df = scratch.save(compute_term_bounds(queries_df, index_df, 10, scratch))
        assert collect_rows(terms_df.filter("is_minor").groupBy("word").count()) == [
            ("the", 50)
        ]
        assert find_candidate_items(terms_df, index_df).count() == 50 * 20


def test_suggests_closest_spelling_for_out_of_vocabulary_words(spark, samples):
    texts = collect_rows(
        run_sql(
            "SELECT title, description FROM products",
            data_dir := str(samples / "sf0.001"),
        )
    )
    doc_freqs = Counter(
        word for pair in texts for word in {*words(pair[0]), *words(pair[1])}
    )
    events_by_word = defaultdict(set)
    for event_id, url in collect_rows(
        run_sql("SELECT event_id, page_url FROM activity_log", data_dir)
    ):
        for name, value in parse_qsl((url or "").partition("#")[0].partition("?")[2]):
            for word in words(value) if name == "q" else ():
                events_by_word[word].add(event_id)
    expected = [
        (word, len(events_by_word[word]), *reference_closest_word(word, doc_freqs))
        for word in events_by_word.keys() - doc_freqs
    ]
    assert {row[3] for row in expected} == {None, 1, 2}
    assert_same_rows(suggest_spellings(spark, data_dir), expected)
