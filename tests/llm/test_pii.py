"""All names, addresses, numbers and keys in these tests are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from marketpanel.llm import label_model, pii
from marketpanel.llm.label_model import LabelModel
from marketpanel.llm.optimize import ConvergenceError
from tests.helpers import explain_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    random_words,
    with_conflicting_columns,
)


def is_luhn_valid(digits: str) -> bool:
    digit_sums = (
        sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
    )
    return sum(digit_sums) % 10 == 0


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


BASE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda v: all(int(octet) <= 255 for octet in v.split(".")),
    ),
    "card": (
        "[0-9]([ -]?[0-9])+",
        lambda v: 14 <= len(extract_digits(v)) <= 19
        and is_luhn_valid(extract_digits(v)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 10 <= len(extract_digits(v)) <= 15),
}


def base_by_hand(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def number(rng, template):
    return re.sub("#", lambda _: rng.choice("234567"), template)


def unlisted_name(rng):
    return " ".join(f"{word}qa".capitalize() for word in random_words(rng, 2))


def listed_name(rng):
    return f"{rng.choice(['Maria', 'Klaus', 'Priya'])} {rng.choice(['Lopez', 'Weber', 'Singh'])}"


def personal(rng):
    """Return a random PII example as a (context prefix, kind, value) tuple."""
    return rng.choice(
        [
            ("call me at ", "phone", number(rng, "(###) ###-####")),
            ("ssn: ", "ssn", number(rng, "1##-##-####")),
            ("ask Dr. ", "name", unlisted_name(rng)),
            ("with ", "name", listed_name(rng)),
            ("token = ", "secret", f"a1{rng.getrandbits(128):032x}"),
            ("she lives at ", "address", number(rng, "### Kalomi Street")),
            ("write to ", "email", f"user{rng.randint(1, 99)} [at] example [dot] org"),
            ("pay ", "iban", "GB82 WEST 1234 5698 7654 32"),
        ]
    )


def make_non_pii_text(rng):
    return rng.choice(
        [
            number(rng, "order 1##-0##-####"),
            number(rng, "part X###-##-####"),
            number(rng, "version 3.###0.1.7"),
            f"commit a1{rng.getrandbits(128):032x}",
            f"near {unlisted_name(rng)}",
            "in Jackson County",
            "code GB83 WEST 1234 5698 7654 32X",
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    phrases = ["".join(personal(rng)[::2]) for _ in range(400)]
    phrases += [make_non_pii_text(rng) for _ in range(800)]
    phrases += [f"Absender: {listed_name(rng)}" for _ in range(60)]
    phrases += [f"Absender: {unlisted_name(rng).split()[0]} Weber" for _ in range(60)]
    texts = [
        f"{prose(rng, 1)} so {phrase}, {prose(rng, 1).lower()}" for phrase in phrases
    ]
    return pii.train(documents(spark, enumerate([*texts, None, ""])))


def detect_spans(spark, model, texts):
    return [
        row.spans
        for row in model.annotate(documents(spark, enumerate(texts))).collect()
    ]


def test_base_spans_match_reference_regex_rules(spark, model):
    rng = random.Random(2)
    fragments = [
        *"0129 -.+@()_aé😀\n",
        "255.",
        "256",
        "0007.",
        "1.2.3.4",
        "a@b.c",
        "+49 30 ",
    ]
    fragments += [
        "4111" * 2,
        "4111 1111 1111 1111",
        "378282246310005",
        "+1 (555) 010-9999",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(3000)]
    expected = list(map(base_by_hand, texts))
    assert min(Counter(span[0] for spans in expected for span in spans).values()) > 300
    detected = [
        [span[:3] for span in spans if span.base]
        for spans in detect_spans(spark, model, texts)
    ]
    assert detected == expected


def test_detects_held_out_pii_with_few_false_positives(spark, model):
    rng = random.Random(3)
    cases = [
        (f"{prose(rng, 1)} so {prefix}", *rest)
        for prefix, *rest in map(personal, [rng] * 300)
    ]
    detected = detect_spans(
        spark, model, [f"{prefix}{value}, and" for prefix, _, value in cases]
    )
    exact_matches = [
        [span[:3] for span in spans] == [(kind, len(prefix), len(prefix + value))]
        for spans, (prefix, kind, value) in zip(detected, cases)
    ]
    assert np.mean(exact_matches) >= 0.98
    non_pii_texts = [
        f"{prose(rng)} so {make_non_pii_text(rng)}, and" for _ in range(300)
    ]
    assert sum(map(bool, detect_spans(spark, model, non_pii_texts))) <= 3


def test_classifier_learns_context_not_covered_by_labeling_functions(spark, model):
    spans_with_cue, spans_without_cue = detect_spans(
        spark, model, ["Absender: Xiadani Quispe", "near Xiadani Quispe"]
    )
    assert [span[:3] for span in spans_with_cue] == [
        ("name", 10, 24)
    ] and spans_without_cue == []


def test_model_and_base_spans_with_same_start_are_ordered_by_kind(spark, model):
    (spans,) = detect_spans(spark, model, ["write to 8.8.8.8 [at] example [dot] org"])
    assert [span[:4] for span in spans] == [
        ("email", 9, 39, False),
        ("ip", 9, 16, True),
    ]


def make_card_number(rng, prefix, luhn_valid):
    while (
        is_luhn_valid(
            digits := prefix + "".join(rng.choices("0123456789", k=16 - len(prefix)))
        )
        != luhn_valid
    ):
        pass
    return digits


def test_distinguishes_cards_from_other_numbers_despite_adjacent_digits(spark):
    rng = random.Random(4)
    cards = [make_card_number(rng, "4", True) for _ in range(201)]
    non_cards = [make_card_number(rng, "", False) for _ in range(400)]
    texts = [
        f"{prose(rng, 1)} {digits} {prose(rng, 1)}" for digits in cards[1:] + non_cards
    ]
    card_model = pii.train(documents(spark, enumerate(texts[:400])))
    expected_by_text = {
        f"{non_cards[0]} {cards[0]}": [("card", 17, 33)],
        f"{cards[0]} {non_cards[0]}": [("card", 0, 16)],
        "so 4111 1111 1111 1111 12/29": [("card", 3, 22)],
        "so 1998 1999 2000 2001 2002": [],
    }
    detected = detect_spans(spark, card_model, [*expected_by_text, *texts[400:]])
    assert [[span[:3] for span in spans] for spans in detected[:4]] == list(
        expected_by_text.values()
    )
    assert not any(detected[4:])


def test_detects_public_ipv6_addresses_without_false_positives(spark, model):
    addresses = ["2001:db8:0:1:2:3:4:5", "2001:DB8::8a2e:7334"]
    negatives = [
        "12:30:45",
        "fe80::1",
        "::1",
        "00:1a:2b:3c:4d:5e",
        "std::add",
        "2001:db8::1::2",
    ]
    detected = detect_spans(
        spark, model, [f"so {value}, and" for value in addresses + negatives]
    )
    expected = [[("ip", 3, 3 + len(value))] for value in addresses] + [[]] * len(
        negatives
    )
    assert [[span[:3] for span in spans] for spans in detected] == expected


def test_label_model_accuracies_match_reference_em_and_ground_truth(spark):
    rng = np.random.default_rng(1)
    true_accuracies = [0.95, 0.8, 0.6, 0.75]
    labels = rng.choice([1, -1], (30_000, 1), p=[0.2, 0.8])
    votes = np.where(rng.random((30_000, 4)) < true_accuracies, labels, -labels)
    votes *= rng.random(votes.shape) < 0.7
    rows = [
        (0, list(pattern), n)
        for pattern, n in Counter(map(tuple, votes.tolist())).items()
    ]
    votes_df = spark.createDataFrame(rows, "form int, votes array<int>, count long")
    initial_model = LabelModel([[0.7] * 4, [0.7] * 4])
    fitted_model = label_model.fit(votes_df, initial_model)

    votes, expected, max_delta = (
        votes[np.abs(votes).sum(axis=1) > 1],
        np.full(4, 0.7),
        1,
    )
    while max_delta >= 1e-3:
        positive_probs = 1 / (1 + np.exp(-votes @ np.log(expected / (1 - expected))))
        agreement_counts = positive_probs @ (votes > 0) + (1 - positive_probs) @ (
            votes < 0
        )
        updated = np.clip(
            (agreement_counts + 20 * 0.7) / (np.abs(votes).sum(axis=0) + 20), 0.5, 0.99
        )
        expected, max_delta = updated, np.abs(updated - expected).max()
    assert (
        fitted_model.accuracies[0] == pytest.approx(expected)
        and fitted_model.accuracies[1] == [0.7] * 4
    )
    assert fitted_model.accuracies[0] == pytest.approx(true_accuracies, abs=0.05)
    with pytest.raises(ConvergenceError):
        label_model.fit(votes_df, initial_model, max_steps=1)


def test_annotate_handles_edge_case_rows_and_long_adversarial_texts(spark, model):
    adversarial_texts = [
        "a" * 10**6 + "@",
        "1" * 10**6,
        "1-" * 300_000,
        "x@y" + ".z" * 300_000,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *adversarial_texts,
        "Ab " * 50_000,
        "é 1.2.3.4 " * 50_000,
        "a@b.c",
        "a@b.c",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "spans", "fields"
    )
    annotated_df = model.annotate(docs_df)
    assert not re.search(
        "Python|Arrow|Exchange", explain_plan(annotated_df, "simple").split("Scan")[0]
    )
    *other_rows, repeated_ip_row, email_row, duplicate_row = annotated_df.collect()
    assert [len(row.spans) for row in other_rows] == [0] * (
        len(EDGE_CASE_TEXTS) + 3
    ) + [1, 0]
    assert [span.start for span in repeated_ip_row.spans] == list(range(2, 500_000, 10))
    assert email_row == duplicate_row and email_row.fields == "mine"
    assert email_row.spans[0][:4] == ("email", 0, 5, True)


def test_redaction_masks_every_span_and_preserves_other_text(spark, model):
    expected_by_text = {
        None: None,
        "nothing": "nothing",
        "😀 a@b.org﻿, Dr. Maria Lopez": "😀 [EMAIL]﻿, Dr. [NAME]",
        "8.8.8.8@b.org +378282246310005.": "[EMAIL] [PHONE].",
    }
    redacted_df = pii.redact(
        model.annotate(documents(spark, enumerate(expected_by_text)))
    )
    assert [row.text for row in redacted_df.collect()] == list(
        expected_by_text.values()
    )


def test_falls_back_to_labeling_function_votes_without_training_data(spark):
    untrained_model = pii.train(documents(spark, []))
    assert detect_spans(spark, untrained_model, []) == []
    detected = detect_spans(
        spark, untrained_model, ["ssn 219-45-6780", "Blue Water", "order 219-45-6780"]
    )
    assert list(map(len, detected)) == [1, 0, 0]
