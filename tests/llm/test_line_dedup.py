"""Test template-based line deduplication against a Python reference and on synthetic boilerplate."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import pandas as pd

from modelward.llm import jobs
from modelward.llm.line_dedup import drop_lines, find_recurring_lines
from tests.llm.support import (
    to_multiset,
    make_edge_case_documents,
    make_random_text,
    table,
    with_conflicting_columns,
    words,
)


def get_duplicate_occurrences(occurrences: list[tuple]) -> list[tuple]:
    return sorted(
        occurrences, key=lambda loc: (hashlib.sha256(loc[0].encode()).digest(), loc[1])
    )[1:]


def reference_line_dedup(docs: list[tuple]) -> list[tuple]:
    keys_by_line = {}
    for text in {text for _, text in docs if text}:
        for line_no, line in enumerate(text.split("\n")):
            tokens = [
                "<*>" if re.search("[0-9]|.@.|://", t) else t for t in words(line)
            ]
            keys_by_line[text, line_no] = [
                (len(tokens), *tokens[:2], pos, t) for pos, t in enumerate(tokens)
            ]
    token_counts = Counter(key for keys in keys_by_line.values() for key in keys)
    occurrences_by_template = defaultdict(list)
    for loc, keys in filter(lambda item: item[1], keys_by_line.items()):
        sorted_counts = sorted((token_counts[key] for key in keys), reverse=True)
        quantile_count = sorted_counts[math.ceil(3 * len(keys) / 5) - 1]
        template = tuple(
            key[-1] if 2 * token_counts[key] > quantile_count else "<*>" for key in keys
        )
        if set(template) != {"<*>"}:
            occurrences_by_template[template].append(loc)
    dropped = set()
    for template, occurrences in occurrences_by_template.items():
        if len(dict(occurrences)) >= 5:
            dropped.update(
                get_duplicate_occurrences(occurrences)
                if len(template) > 50
                else occurrences
            )
    exact_matches = defaultdict(list)
    for text, line_no in (loc for loc, keys in keys_by_line.items() if len(keys) > 50):
        exact_matches[text.split("\n")[line_no].encode().strip()].append(
            (text, line_no)
        )
    for occurrences in (
        group for group in exact_matches.values() if len(dict(group)) >= 2
    ):
        dropped.update(get_duplicate_occurrences(occurrences))

    rows = []
    for doc_id, text in docs:
        doc_lines = [] if text is None else text.split("\n")
        kept_lines = [
            line
            for line_no, line in enumerate(doc_lines)
            if (text, line_no) not in dropped
        ]
        rows.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(doc_lines),
                len(doc_lines) - len(kept_lines),
            )
        )
    return rows


def test_removes_boilerplate_with_variable_fields(session):
    # Usernames and email addresses are synthetic.
    boilerplate = "Posted by user{0} in forum{0} with our mobile app\n"
    boilerplate += "Page {1} of 9: mail a{1}@example.com"
    bodies = {
        n: f"{make_random_text(n, 30)}\n\n{n}\n {make_random_text(-n, 9)}\r"
        for n in range(20, 32)
    }
    docs = [
        (n, f"{boilerplate.format(chr(77 + n), n)}\n{body}")
        for n, body in bodies.items()
    ]
    docs += [(n, "A whole text\nthat is copied") for n in range(40, 50)]
    docs += [(50, "Said six times\n" * 6), (51, "Page 1  of 2: mail\tb@example.com")]
    docs += make_edge_case_documents()
    df = with_conflicting_columns(table(session, docs), "_text_key", "n_lines")

    recurring_df = find_recurring_lines(df)
    assert set(recurring_df.select("template", "n_documents").collect()) == {
        ("Posted by <*> in <*> with our mobile app", 12),
        ("Page <*> of <*> mail <*>", 13),
    }
    cleaned_df = drop_lines(df, recurring_df)
    expected = [
        (n, (bodies | {51: ""}).get(n, text), "own _text_key") for n, text in docs
    ]
    assert to_multiset(cleaned_df.select("doc_id", "text", "_text_key")) == to_multiset(
        expected
    )
    assert to_multiset(cleaned_df.drop("_text_key")) == to_multiset(
        reference_line_dedup(docs)
    )


def test_keeps_one_copy_of_long_line_shared_across_texts(session):
    in_two_texts, in_four_texts, in_five_texts, in_one_text = (
        make_random_text(seed, 51) for seed in range(4)
    )
    short_line = make_random_text(4, 50)
    shared = [
        in_two_texts,
        f" {in_two_texts}\r\n{in_two_texts}",
        *[in_four_texts] * 4,
        *[in_five_texts] * 5,
        *[short_line] * 4,
    ]
    docs = [
        (n, f"{make_random_text(100 + n, 60)}\n{line}") for n, line in enumerate(shared)
    ]
    docs += [(n, f"{in_one_text}\n{in_one_text}") for n in (30, 31)]
    df = table(session, docs)
    cleaned_rows = drop_lines(df, find_recurring_lines(df)).collect()
    line_counts = Counter(
        line.strip() for row in cleaned_rows for line in row.text.split("\n")
    )
    assert [
        line_counts[line]
        for line in (
            in_two_texts,
            in_four_texts,
            in_five_texts,
            short_line,
            in_one_text,
        )
    ] == [1, 1, 1, 4, 4]
    assert to_multiset(cleaned_rows) == to_multiset(reference_line_dedup(docs))


def test_keeps_one_near_duplicate_document_intact(session):
    def make_variant(n: int) -> str:
        return "\n".join(
            f"{make_random_text(seed, 60)} edition{n} {make_random_text(-seed, 20)}"
            for seed in (1, 2, 3)
        )

    docs = [(n, f"{make_variant(n)}\n{make_random_text(4, 70)}") for n in range(40)]
    df = table(session, docs)
    cleaned_rows = drop_lines(df, find_recurring_lines(df)).collect()
    [retained_row] = [row for row in cleaned_rows if row.text]
    assert retained_row.text == dict(docs)[retained_row.doc_id]
    assert to_multiset(cleaned_rows) == to_multiset(reference_line_dedup(docs))


def test_empty_input_returns_no_rows(spark):
    assert (
        drop_lines(table(spark, []), find_recurring_lines(table(spark, []))).collect()
        == []
    )


def test_job_matches_reference(spark, sample_dir):
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet")
    expected = reference_line_dedup(list(zip(docs.doc_id, docs.text)))
    assert to_multiset(
        jobs.texts_without_boilerplate(spark, sample_dir)
    ) == to_multiset(expected)
    assert 0 < sum(row[3] for row in expected) < 0.2 * sum(row[2] for row in expected)
