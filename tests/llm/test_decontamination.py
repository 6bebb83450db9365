"""Tests for detecting benchmark contamination in documents. All questions are synthetic."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from starsift.llm import decontamination, queries
from starsift.llm.benchmark_index import index_benchmark
from starsift.llm.decontamination import (
    drop_contaminated,
    flag_contaminated,
    find_leaked_items,
    join_matching_windows,
)
from starsift.llm.templates import NAME, NUMBER, UNIT, Canonicaliser
from tests.llm.support import (
    make_edge_case_documents,
    create_documents_df,
    generate_text,
    read_stored_rows,
)
from tests.support import create_df, rows

QUESTION_TEMPLATE = (
    "{0} walks {2} {3} to the market and meets {1}, who came by bus from the other side of town. "
    "If {4} walks home again, how many {5} has she walked?"
)
BOILERPLATE_PHRASE = "Which of the following statements is true about the structure of"
PASSAGE = generate_text(60, "shared passage")
PRICE_TEMPLATE = "A shop sells {} lamps for {} dollars each, so how much does it earn?"
BENCHMARK_ITEMS = [
    (1, QUESTION_TEMPLATE.format("Alice", "Bob", "3", "miles", "Alice", "miles")),
    (2, "Which river flows through the old capital?"),
    (3, "1 2 3 4 5 6 7 8 9 10 11 12"),
    (4, "Too short."),
    (5, None),
    (None, generate_text(15, "nameless")),
    (6, "Who wrote Pride and Prejudice?"),
    (7, "42"),
    (8, "?! ..."),
    (9, "Find 12 + 7 * 3 - 4 / 2"),
    (
        10,
        f"{generate_text(5, 'before')} {generate_text(12, 'inner')} {generate_text(5, 'after')}",
    ),
    (11, generate_text(12, "inner")),
    (12, PRICE_TEMPLATE.format(3, 8)),
    (13, PRICE_TEMPLATE.format(4, 9)),
    (14, PRICE_TEMPLATE.format(4, 9)),
    *[(100 + n, f"{BOILERPLATE_PHRASE} {generate_text(3, n)}?") for n in range(20)],
    *[(200 + n, f"{PASSAGE} {generate_text(4, -n - 1)}?") for n in range(20)],
    (1, QUESTION_TEMPLATE.format("Alice", "Bob", "3", "miles", "Alice", "miles")),
]

# Case name -> (text, expected), where expected is (leaked item IDs, verbatim) or None if clean.
CASES = {
    "copy": (BENCHMARK_ITEMS[0][1], ([1], True)),
    "shouted": (BENCHMARK_ITEMS[0][1].upper().replace(" ", "!!\n"), ([1], True)),
    "refilled": (
        "Nguyen walks 1,250.5km to the market and meets Zoë, who came by bus, and left.",
        ([1], False),
    ),
    "spelled out": (
        "Omar walks seven feet to the market and meets Li, who came",
        ([1], False),
    ),
    "longer values": (
        "Mary Ann walks twenty-five km to the market and meets Li Wei, who came",
        ([1], False),
    ),
    "consistent only word by word": (
        "Li Wei walks 7 km to the market and meets Li Wei.",
        ([1], False),
    ),
    "two names became one": ("Omar walks 7 km to the market and meets Omar.", None),
    "a word for a number": ("Omar walks many km to the market and meets Li", None),
    "short item": ("Quiz: which river flows through the old capital", ([2], True)),
    "part of a short item": ("Which river flows through the old town?", None),
    "same numbers": ("1, 2, 3, 4, 5, 6, 7, 8, 9, 10", ([3], True)),
    "other numbers": (" ".join(map(str, range(50, 80))), None),
    "two words as a sentence": ("Too short.", ([4], True)),
    "two words in a sentence": ("Life is too short for that.", None),
    "five words": ("we asked Who wrote Pride and Prejudice? and waited", ([6], True)),
    "five words refilled": ("Who wrote Romeo and Juliet?", None),
    "one token on a line": ("so\n42\n", ([7], True)),
    "one token in a line": ("it took 42 tries", None),
    "only punctuation": ("\n?! ...\n", ([8], True)),
    "other operands": ("Find 5+6 * 8 - 9 / 10.", ([9], False)),
    "other operators": ("Find 12 - 7 * 3 + 4 / 2.", None),
    "a list of years": ("you can find 2019, 2020, 2021, 2022, 2023 reports", None),
    "names in lower case": (
        "omar walks 7 km to the market and meets li, who came by bus, and left.",
        ([1], False),
    ),
    "too little beside lower-case names": (
        "father walks 7 km to the market and meets us",
        None,
    ),
    "an item inside another": (generate_text(12, "inner"), ([10, 11], True)),
    "a template of three items": (PRICE_TEMPLATE.format(5, 6), ([12], False)),
    "one text of that template": (PRICE_TEMPLATE.format(4, 9), ([12, 13], True)),
    "a stock phrase": (f"{BOILERPLATE_PHRASE} bridges?", None),
    "one word beyond the stock phrase": (
        f"{BOILERPLATE_PHRASE} {generate_text(1, 7)} bridges?",
        None,
    ),
    "an item with the stock phrase": (
        f"{BOILERPLATE_PHRASE} {generate_text(3, 7)}?",
        ([107], True),
    ),
    "a passage of many items": (PASSAGE, ([], True)),
    "item without id": (generate_text(15, "nameless"), ([], True)),
}


@pytest.fixture(scope="module")
def benchmark_items(spark):
    return create_df(spark, "item_id long, text string", BENCHMARK_ITEMS).withColumn(
        "window", lit(0)
    )


@pytest.fixture(scope="module")
def cases(spark):
    texts = [
        f"{generate_text(20, name)}. {text} {generate_text(20, 0)}"
        for name, (text, _) in CASES.items()
    ]
    return create_documents_df(spark, list(enumerate(texts)))


@pytest.fixture(scope="module")
def verdicts(cases, benchmark_items):
    return dict(
        zip(
            CASES, flag_contaminated(cases, benchmark_items).orderBy("doc_id").collect()
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_flags_contaminated_documents(verdicts, case):
    row = verdicts[case]
    assert ((row.item_ids, row.verbatim) if row.contaminated else None) == CASES[case][
        1
    ]


@pytest.mark.parametrize(
    "case, n_items, n_sharing, coverage",
    [
        ("copy", 1, 0, 1),
        ("same numbers", 1, 0, 10 / 12),
        ("an item inside another", 2, 0, 1),
        ("a template of three items", 3, 0, 1),
        ("one text of that template", 3, 0, 1),
        ("a passage of many items", 0, 20, 60 / 64),
        ("item without id", 1, 0, 1),
        ("a stock phrase", 0, 0, 0),
    ],
)
def test_counts_and_coverage(verdicts, case, n_items, n_sharing, coverage):
    row = verdicts[case]
    assert (row.n_items, row.n_sharing, row.coverage) == (n_items, n_sharing, coverage)


def test_finds_all_leaked_items_across_multiple_passes(
    cases, benchmark_items, monkeypatch
):
    monkeypatch.setattr(decontamination, "FILTER_CAPACITY", 3000)
    matches = rows(find_leaked_items(cases, index_benchmark(benchmark_items)))
    item_ids_by_case = {
        case: {row[1] for row in matches if row[0] == n} for n, case in enumerate(CASES)
    }
    assert item_ids_by_case["a template of three items"] == {12, 13, 14}
    assert item_ids_by_case["a passage of many items"] == set(range(200, 220))
    assert all(
        bool(item_ids_by_case[case]) == bool(expected)
        for case, (_, expected) in CASES.items()
    )


def test_shared_preamble_does_not_cause_join_fan_out(spark):
    preamble = "Answer the question below in at most 3 steps and show all of your work"
    items = [
        (
            n,
            f"{preamble}. {generate_text(3 + n % 30, n)} {n + 4} {generate_text(3, -n)}",
        )
        for n in range(500)
    ]
    index = index_benchmark(create_df(spark, "item_id long, text string", items))
    docs_df = create_documents_df(
        spark,
        [(n, f"{preamble}. Unrelated {generate_text(9, n)[1:]}") for n in range(500)],
    )
    preamble_matches_df = join_matching_windows(docs_df, index).filter("start < 15")
    assert preamble_matches_df.count() == 500 * (len(preamble.split()) - 9)


NAMES = "Ada Ben Cleo Dev".split()
UNITS = "km kg mile".split()
SLOT_VALUES = {NUMBER: list("12345"), UNIT: UNITS, NAME: NAMES}


def get_slot_type(word):
    return next(
        (slot_type for slot_type, values in SLOT_VALUES.items() if word in values), None
    )


def holds(doc, item):
    """Return whether a tokenized document contains an item, by brute force over all offsets."""
    window_size = min(len(item), 10)
    for offset in range(-len(item), len(doc)):
        overlap = range(max(-offset, 0), min(len(doc) - offset, len(item)))
        pairs = {n: (item[n], doc[n + offset]) for n in overlap}
        loose_matches = {
            n
            for n, (old, new) in pairs.items()
            if get_slot_type(old) == NAME and not get_slot_type(new)
        }
        verbatim_matches = {
            n for n, (old, new) in pairs.items() if old.lower() == new.lower()
        }
        template_matches = loose_matches | {
            n for n in pairs if len({get_slot_type(w) or w for w in pairs[n]}) == 1
        }
        windows = [
            set(range(start, start + window_size))
            for start in range(len(item) - window_size + 1)
        ]
        if any(window <= verbatim_matches for window in windows):
            return True
        informative_windows = [
            w
            for w in windows
            if 2 * sum(bool(get_slot_type(item[n])) for n in w) <= window_size
        ]
        covered = set().union(
            *(
                w
                for w in (*informative_windows, set(range(len(item))))
                if w <= template_matches
            )
        )
        substitutions = {
            (item[n], pairs[n][1].lower()) for n in covered if get_slot_type(item[n])
        }
        names = [new for old, new in substitutions if get_slot_type(old) == NAME]
        is_consistent = len(dict(substitutions)) == len(substitutions) and len(
            set(names)
        ) == len(names)
        if is_consistent and len(covered - loose_matches) >= window_size:
            return True
    return False


def test_random_slot_substitutions_match_brute_force_reference(spark):
    rng = random.Random(0)

    def add_slots(words):
        slot_types = (
            n % 2 and rng.choice([None, *SLOT_VALUES]) for n in range(len(words))
        )
        return [
            rng.choice(SLOT_VALUES[slot_type]) if slot_type else word
            for word, slot_type in zip(words, slot_types)
        ]

    def make_variant(item):
        substitutions = {
            old: rng.choice(values) for values in SLOT_VALUES.values() for old in values
        }
        words = [substitutions.get(word, word) for word in item]
        position = rng.randrange(len(words))
        words[position] = rng.choice(
            [
                words[position],
                *SLOT_VALUES.get(get_slot_type(item[position]), ["other"]),
            ]
        )
        words = [word.lower() for word in words] if rng.random() < 0.3 else words
        return ["lead", *words[rng.choice([0, 0, 3]) :], "tail", "end"]

    items = [
        add_slots(generate_text(rng.randrange(6, 25), n).split()) for n in range(30)
    ]
    items += [make_variant(item)[1:-2] for item in items if len(item) > 9]
    docs = [make_variant(rng.choice(items)) for _ in range(200)]
    expected = [
        (doc_id, item_id)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if any(word in doc for word in item if not get_slot_type(word))
        and holds(doc, item)
    ]
    benchmark_df = create_df(
        spark, "item_id long, text string", enumerate(map(" ".join, items))
    )
    docs_df = create_documents_df(spark, list(enumerate(map(" ".join, docs))))
    leaks_df = find_leaked_items(docs_df, index_benchmark(benchmark_df)).select(
        "doc_id", "item_id"
    )
    assert sorted(rows(leaks_df)) == expected and 40 < len(dict(expected)) < 160


def test_slot_values_must_be_consistent_across_windows(spark):
    template = "{} gave {} pens to {} and kept {} for school but then {} lost {} pens on {} trips"
    original = template.format(*"Ann 1 Bo 2 Ann 3 4".split())
    benchmark_df = create_df(spark, "item_id long, text string", [(1, original)])
    slot_values = ["Eve 5 Max 6 Eve 7 8", "Eve 5 Max 6 Kim 7 8", "Eve 5 Max 5 Eve 5 5"]
    docs_df = create_documents_df(
        spark,
        [(n, template.format(*values.split())) for n, values in enumerate(slot_values)],
    )
    assert rows(drop_contaminated(docs_df, benchmark_df).select("doc_id")) == [(1,)]


def test_slot_spans_multiple_words_but_not_punctuation(spark):
    template = "{} gave {} pens to {}. {} kept {} for the next school trip"
    original = template.format("Ann Lee", "two hundred", "Bo", "Ann Lee", 3)
    benchmark_df = create_df(spark, "item_id long, text string", [(1, original)])
    texts = [
        "Exercises\n" + template.format("Eve", 5, "Max Roe", "Eve", "forty two"),
        template.format("Eve", 5, "Max", "Kim", 6),
    ]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    assert rows(drop_contaminated(docs_df, benchmark_df).select("doc_id")) == [(1,)]


def test_slot_heavy_items_match_on_full_template(spark):
    sum_template = "What is {} km {} m plus {} km {} m plus {} km {} m {} {} km?"
    items = [
        (1, "What is 15% of 80 dollars?"),
        (2, sum_template.format(1, 2, 3, 4, 5, 6, "minus", 1)),
        (3, sum_template.format(1, 2, 3, 4, 5, 6, "over", 1)),
    ]
    expected_leaks = {
        "What is 20% of 50 dollars?": [1],
        "So what is twenty-five percent of 50 euros, then?": [1],
        "What is 20% of 50 voters?": [],
        sum_template.format(9, 8, 7, 6, 5, 4, "minus", 9): [2],
        f"Quiz: {sum_template.format(9, 'forty two', 7, 6, 5, 4, 'over', 9)} Show your work.": [
            3
        ],
        sum_template.format(9, 8, 7, 6, 5, 4, "minus", 3): [],
        sum_template.format(9, 8, 7, 6, 5, 4, "times", 9): [],
        sum_template.format(9, 8, 7, 6, 5, 4, "minus", 9).removesuffix("km?"): [],
        "km?": [],
    }
    docs_df = create_documents_df(spark, list(enumerate(expected_leaks))).coalesce(1)
    flagged = flag_contaminated(
        docs_df, create_df(spark, "item_id long, text string", items)
    ).collect()
    assert {row.text: row.item_ids for row in flagged} == expected_leaks
    assert not any(row.verbatim for row in flagged)


def test_placeholder_runs_do_not_cross_text_boundaries():
    by_word, by_run = Canonicaliser().readings(
        pa.array(["Ann Lee", "", "Bo Roe, Eve", " "])
    )
    assert by_word[1].tolist() == [0, 2, 2, 5, 5] and by_run[1].tolist() == [
        0,
        1,
        1,
        3,
        3,
    ]
    for blank_texts in [], [""], [" \n"]:
        tokenizations = Canonicaliser().readings(pa.array(blank_texts, pa.string()))
        assert [len(tokenization.tokens) for tokenization in tokenizations] == [0, 0]


def test_placeholders_are_typed():
    by_word, _ = Canonicaliser().readings(
        pa.array(["If Zoë pays $4.50 for two kg, is it 3%?"])
    )
    slot_types = [
        int(token) if token <= NAME else None for token in by_word.tokens["template"]
    ]
    assert slot_types == [
        None,
        NAME,
        None,
        UNIT,
        NUMBER,
        None,
        NUMBER,
        UNIT,
        None,
        None,
        NUMBER,
        UNIT,
    ]


def test_sample_leaks_match_ngram_overlap(spark, sample_dir):
    def extract_ngrams(text):
        words = re.findall(r"[^\W\d_]+|\d+", text.casefold())
        return set(zip(*(words[shift:] for shift in range(10))))

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for (text,) in read_stored_rows(sample_dir, "benchmark", "text")
        )
    )
    docs = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    expected = {
        doc_id: not benchmark_ngrams.isdisjoint(extract_ngrams(text))
        for doc_id, text in docs
    }
    result_df = queries.benchmark_leaks(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert any(expected.values()) and dict(rows(result_df)) == expected


def test_keeps_edge_case_rows_and_drops_contaminated_rows_regardless_of_id(
    spark, benchmark_items
):
    clean_records = make_edge_case_documents()
    item_text = BENCHMARK_ITEMS[0][1]
    docs_df = create_documents_df(
        spark,
        [
            *clean_records,
            (None, item_text),
            (1, item_text),
            (1, item_text),
            (8, f"{clean_records[-1][1]} {item_text}"),
        ],
    )
    decontaminated_df = drop_contaminated(docs_df, benchmark_items)
    assert rows(decontaminated_df) == rows(create_documents_df(spark, clean_records))


def test_handles_empty_inputs(spark, benchmark_items):
    assert flag_contaminated(create_documents_df(spark, []), benchmark_items).isEmpty()
    assert drop_contaminated(
        create_documents_df(spark, BENCHMARK_ITEMS), benchmark_items.limit(0)
    ).count() == len(BENCHMARK_ITEMS)
