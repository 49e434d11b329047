from collections import Counter

from ludolake.llm.line_frequency import (
    STATISTICS,
    LineThresholds,
    clean_documents,
    evaluate_documents,
)
from ludolake.operators import salting
from tests.builders import as_multiset, frame
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    edge_case_documents,
    random_text,
    spaced_words,
)


def statistics(text: str | None) -> tuple:
    words = spaced_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_statistics_and_base_rules_on_edge_cases(spark):
    results_df = evaluate_documents(edge_case_documents(spark))
    expected = [
        (key, *statistics(text), key in (7, 8, 9))
        for key, text in EDGE_CASE_TEXTS.items()
    ]
    assert as_multiset(results_df, "doc_id", *STATISTICS, "kept") == as_multiset(
        expected
    )


def test_removes_lines_only_above_per_host_frequency_thresholds(spark, monkeypatch):
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 2)

    def with_footer(key: int) -> str:
        footer = (
            f"Page {key % 10} of\tOUR site"
            if key % 2
            else f" page  {key % 10} of our site\r"
        )
        return f"{footer}\n\n{random_text(key, 60)}\n{footer}"

    banner = random_text(99, 70)
    rows = [
        *((key, with_footer(key), "en", None, 1) for key in range(4)),
        *(
            (key, with_footer(key), "en", "at the count limit", 1)
            for key in range(10, 13)
        ),
        *(
            (key, with_footer(key), "en", "at the share limit", 1)
            for key in range(20, 24)
        ),
        *(
            (key, random_text(key, 60), "en", "at the share limit", 1)
            for key in range(24, 28)
        ),
        *((key, random_text(30, 60), "en", "copies", 1) for key in range(30, 40)),
        *(
            (key, f"{banner}\n{random_text(key, key - 13)}", "en", "thin", 1)
            for key in range(41, 45)
        ),
    ]
    documents_df = frame(spark, DOCUMENTS_SCHEMA, rows).coalesce(2)
    thresholds = LineThresholds(max_host_share=0.5)

    results = by_id(evaluate_documents(documents_df, thresholds))
    removals = {
        key: row.removed_lines for key, row in results.items() if row.removed_words
    }
    assert removals == dict.fromkeys(range(4), [0, 3]) | dict.fromkeys(
        range(41, 45), [0]
    )
    assert {key for key, row in results.items() if row.depleted} == {41, 42}

    cleaned = {key: f"\n{random_text(key, 60)}" for key in range(4)}
    cleaned |= {43: random_text(43, 30), 44: random_text(44, 31)}
    expected = [
        (
            key,
            cleaned.get(key, text),
            lang,
            source,
            len(cleaned[key]) if key in cleaned else n_chars,
        )
        for key, text, lang, source, n_chars in rows
        if key not in (41, 42)
    ]
    assert as_multiset(clean_documents(documents_df, thresholds)) == as_multiset(
        expected
    )


def test_default_threshold_does_not_increase_for_large_hosts(spark):
    texts = {key: random_text(key, 60) for key in range(1000)}
    texts |= {key: f"{texts[key]}\nin four documents" for key in range(4)}
    texts |= {key: f"{texts[key]}\nin three documents" for key in range(10, 13)}
    texts |= {
        key: f"{random_text(5000, 70)}\n{random_text(key, 25)}" for key in range(20, 25)
    }
    results = by_id(evaluate_documents(documents(spark, texts)))
    removals = {
        key: row.removed_lines for key, row in results.items() if row.removed_words
    }
    assert removals == dict.fromkeys(range(4), [1]) | dict.fromkeys(range(20, 25), [0])
    assert {key for key, row in results.items() if not row.kept} == set(range(20, 25))


def test_removes_boilerplate_but_preserves_near_duplicate_content(spark):
    article = "\n".join(random_text(seed, 50) for seed in range(100, 104))
    bodies = {key: f"{article}\n{random_text(key, 3)}" for key in range(8)}
    bodies |= {key: random_text(key, 60) for key in range(10, 13)}
    documents_df = documents(
        spark, {key: f"{body}\nall about us" for key, body in bodies.items()}
    )
    assert as_multiset(clean_documents(documents_df), "doc_id", "text") == as_multiset(
        list(bodies.items())
    )
