import pytest

from layerwarden.llm.decontamination import Decontaminator
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import to_multiset, index_by_key, create_df

# All benchmark questions in this module are synthetic.
QUESTION_TEMPLATE = (
    "{0} buys {1} {2} of rice at the market and gives {3} {4} of it to {5}. "
    "How much of the rice does {6} still have when {5} goes home?"
)
QUESTION = QUESTION_TEMPLATE.format("Ann", 12, "kg", 3, "kg", "Omar", "Ann")
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, "which river is the longest river here"),
    (3, "Yes or no?"),
    (4, None),
    (5, "Add 4 8 15 16 23 42 108 and 7 9 11 13."),
    (None, generate_prose("item", 40)),
]
CONTAMINATED_DOCS = {
    "verbatim": QUESTION,
    "other values": QUESTION_TEMPLATE.format(
        "Zoë", "1,500.5", "pounds", "two", "pounds", "Li", "Zoë"
    ),
    "longer names": QUESTION_TEMPLATE.format(
        "Mary Ann Lee", 5, "tons", 2, "tons", "Li Wei", "Mrs Lee"
    ),
    "other case and punctuation": QUESTION.upper().replace(" ", " –\n"),
    "one word changed": QUESTION.replace("much", "little"),
    "a long part": " ".join(generate_prose("item", 40).split()[10:25]),
    "shorter than a window": "Which river is the longest river here?",
    "mostly numbers": BENCHMARK_ITEMS[5][1],
    "far into a long text": f"{generate_prose('long', 200_000)} {QUESTION}",
}
CLEAN_DOCS = {
    "a name that does not recur": QUESTION_TEMPLATE.format(
        "Zoë", 5, "tons", 2, "tons", "Li", "Max"
    ),
    "a long name that does not recur": QUESTION_TEMPLATE.format(
        "Mr Lee", 5, "g", 2, "g", "Li Wei", "Mr Roy"
    ),
    "two names made one": QUESTION_TEMPLATE.format(
        "Zoë", 5, "tons", 2, "tons", "Zoë", "Zoë"
    ),
    "a unit that does not recur": QUESTION_TEMPLATE.format(
        "Zoë", 5, "tons", 2, "miles", "Li", "Zoë"
    ),
    "a common phrase": "There were sacks of rice at the market and gives",
    "too short an item": "Yes or no?",
    "other numbers alone": "Add 1 2 3 5 6 10 12 and 14 17 18 19.",
}


@pytest.fixture(scope="module")
def decontaminator(spark):
    return Decontaminator(
        add_conflicting_columns(
            create_df(spark, "item_id bigint, text string", BENCHMARK_ITEMS)
        )
    )


@pytest.fixture(scope="module")
def verdicts(spark, decontaminator):
    cases = [
        (n, f"{generate_prose(n, 30)}\n{t} {generate_prose(0, 9)}")
        for n, t in (CONTAMINATED_DOCS | CLEAN_DOCS).items()
    ]
    return index_by_key(
        decontaminator.flag(create_df(spark, "name string, text string", cases)), "name"
    )


@pytest.mark.parametrize("case", CONTAMINATED_DOCS | CLEAN_DOCS)
def test_flags_only_contaminated_documents(verdicts, case):
    assert verdicts[case].contaminated == (case in CONTAMINATED_DOCS)


def test_reports_match_details(verdicts):
    match = verdicts["other values"]
    clean = verdicts["a common phrase"]
    assert (match.n_items, match.item_id, match.matched_tokens, match.coverage) == (
        1,
        1,
        30,
        1,
    )
    assert (clean.n_items, clean.item_id, clean.matched_tokens, clean.coverage) == (
        0,
        None,
        0,
        0,
    )
    assert (verdicts["a long part"].item_id, verdicts["a long part"].coverage) == (
        None,
        15 / 40,
    )


def test_multiword_value_matches_single_placeholder(spark):
    template = (
        "an oven at {0} cools for {1} {2} and then loses {3} more, so how warm is it?"
    )
    item = template.format("200 °C", 5, "minutes", 7)
    texts = [
        template.format(
            "four hundred twenty-five degrees Fahrenheit", "two dozen", "seconds", 9
        ),
        template.format("1.5 million kelvin", "thirty one", "days", "six hundred"),
    ]
    detector = Decontaminator(
        create_df(spark, "item_id bigint, text string", [(1, item)])
    )
    assert to_multiset(
        detector.flag(documents(spark, enumerate(texts))).select("coverage")
    ) == {(1.0,): 2}


def test_multiword_name_matches_single_placeholder(spark):
    template = (
        "{0} drives down to {1}, {2} walks over to {3} and both wait for {4} there"
    )
    item = template.format("Mary Ann Lee", "New York", "Omar", "New Delhi", "Li Wei")
    texts = [
        template.format("Zoë", "Rome", "Max Roy", "San Luis Obispo", "Ida"),
        item.lower(),
        template.format("Zoë", "Rome", "Max Roy", "Rome", "Ida"),
    ]
    detector = Decontaminator(
        create_df(spark, "item_id bigint, text string", [(1, item)])
    )
    result = detector.flag(documents(spark, enumerate(texts))).select(
        "doc_id", "matched_tokens"
    )
    assert dict(result.collect()) == {0: 16, 1: 21, 2: 0}


def test_boilerplate_counts_toward_matches_without_join_explosion(spark):
    boilerplate = "which of the following statements is true of the"
    item_words = [generate_prose(n, 30).lower().split() for n in range(200)]
    items = [(n, " ".join([boilerplate, *words])) for n, words in enumerate(item_words)]
    detector = Decontaminator(create_df(spark, "item_id bigint, text string", items))
    at_threshold, below_threshold = (
        " ".join([boilerplate, *item_words[7][:n]]) for n in (4, 3)
    )
    texts = (
        [at_threshold] * 100
        + [below_threshold]
        + [f"{boilerplate} x{n}" for n in range(200)]
    )
    docs = documents(spark, enumerate(texts))
    assert to_multiset(
        detector.matches(docs).filter("item.id = 7").select("item_tokens")
    ) == {(39,): 6 + 5}
    assert detector.matches(docs).select("key").distinct().count() == 2
    result = detector.flag(docs).select("item_id", "matched_tokens")
    assert to_multiset(result) == {(7, 13): 100, (None, 0): 201}


def test_long_shared_passage_matches_all_items(spark):
    passage = generate_prose("shared", 13).lower()
    items = [(n, f"{passage} {generate_prose(n, 30)}") for n in range(20)]
    detector = Decontaminator(create_df(spark, "item_id bigint, text string", items))
    assert detector.flag(documents(spark, [(1, passage)])).first().n_items == 20


def test_handles_edge_cases_ties_and_column_conflicts(spark, decontaminator):
    contaminated_rows = [(None, f"{BENCHMARK_ITEMS[2][1]} {QUESTION}")] * 2
    docs = add_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS + contaminated_rows), "contaminated", "template"
    )
    flagged = decontaminator.flag(docs)
    clean = decontaminator.clean(docs)
    assert_conflicting_columns_preserved(flagged)
    assert to_multiset(flagged.select("n_items", "item_id")) == {
        (0, None): len(EDGE_CASE_ROWS),
        (2, 1): 2,
    }
    assert clean.columns == docs.columns
    assert to_multiset(clean.select("doc_id", "text")) == to_multiset(EDGE_CASE_ROWS)


def test_handles_empty_corpus_and_empty_benchmark(spark, decontaminator):
    assert decontaminator.flag(documents(spark, [])).collect() == []
    empty_detector = Decontaminator(create_df(spark, "item_id bigint, text string", []))
    assert empty_detector.clean(documents(spark, [(1, QUESTION)])).count() == 1
