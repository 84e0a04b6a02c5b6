import re
import textwrap

import pyarrow as pa
import pytest

from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    lower_ascii,
    generate_text,
    read_parquet_rows,
)
from tillcast.llm import queries
from tillcast.llm.license_scan import LicenseIndex
from tillcast.llm.license_templates import DEFAULT_TEMPLATES, NOTICES, LicenseTemplate

LABELS_BY_LICENSE_NAME = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
INDEX = LicenseIndex(DEFAULT_TEMPLATES, min_score=0.75, max_drift=8)
MIT = next(notice.text for notice in NOTICES if notice.label == "mit")


def find_license_matches(text):
    return INDEX.scan(pa.array([text])).to_pylist()[0]["license_matches"]


def match_names_brute_force(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    phrases = [(name.split(), label) for name, label in LABELS_BY_LICENSE_NAME.items()]
    matches = [
        (i, label)
        for i in range(len(words))
        for name, label in phrases
        if words[i : i + len(name)] == name
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return [
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    ]


def test_license_name_detection_matches_brute_force(spark, sample_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            "MIT",
            "License cc",
            "by",
            "cc cc by by CC-BY_cc.by",
            "émit license",
            "mit licenses",
            "MIT License",
        ],
        "GNU general\npublic LICENSE or apache-license, not gnu general license",
        f"{generate_text(0, 150_000)} mit license",
        *(notice.text for notice in NOTICES),
        *(row["text"] for row in read_parquet_rows(sample_dir)),
    ]
    result = collect_by_doc_id(
        queries.license_scan(
            spark, corpora.write_corpus(tmp_path, documents=corpora.table(texts))
        )
    )
    assert len(result) == len(texts)
    for doc_id, row in result.items():
        assert list(row.values())[1:6] == match_names_brute_force(texts[doc_id])
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert 0.75 <= row["score"] <= 1 if row["labels"] else row["score"] == 0


@pytest.mark.parametrize(
    "template", DEFAULT_TEMPLATES, ids=lambda template: template.label
)
def test_detects_template_inside_comment(template):
    text = f"{generate_text(1, 30)}\n{textwrap.indent(textwrap.fill(template.text.upper(), 40), ' * ')}\n{generate_text(2, 30)}"
    matches = [
        match
        for match in find_license_matches(text)
        if match["template"] == DEFAULT_TEMPLATES.index(template)
    ]
    assert [(match["start"], match["label"], match["score"]) for match in matches] == [
        (30, template.label, 1.0)
    ]


def test_reworded_notice_has_lower_score():
    (match,) = find_license_matches(
        MIT.replace("any person", "each company or person").replace(
            "merge, publish, ", ""
        )
    )
    assert match["label"] == "mit" and 0.75 < match["score"] < 1


def test_match_requires_key_phrases_and_word_order():
    assert not find_license_matches(
        MIT.replace("is hereby granted", "is hereby not granted")
    )
    assert not find_license_matches(
        f"is hereby granted free of charge without restriction {' '.join(reversed(MIT.split()))}"
    )


def test_detects_all_notices_in_document():
    text = f" {generate_text(0, 20)} ".join(notice.text for notice in NOTICES * 2)
    labels = [
        match["label"]
        for match in find_license_matches(text)
        if DEFAULT_TEMPLATES[match["template"]] in NOTICES
    ]
    assert labels == [notice.label for notice in NOTICES * 2]


def test_rejects_key_phrase_missing_from_template():
    with pytest.raises(ValueError, match="key phrases"):
        LicenseIndex([LicenseTemplate("own", "use it freely", ("sell it",))], 0.75, 8)
