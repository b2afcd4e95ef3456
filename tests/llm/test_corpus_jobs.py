"""The corpus jobs and the pipeline over whole small tables, against plain versions."""

import os
import re
from collections import defaultdict

import pytest

import corpus_pipeline
import plain
from fleetlake.llm import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {row["doc_id"]: row["text"] for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def by_id(rows):
    return {row[0]: tuple(row)[1:] for row in rows.collect()}


def test_licence_phrases(spark, folder, texts):
    found = by_id(jobs.license_scan(spark, folder))
    for doc, text in texts.items():
        words, places = plain.license_places(text)
        starts = [at for at, _ in places]
        base = ",".join(sorted({label for _, label in places}))
        assert found[doc][:5] == (words, len(places), min(starts, default=None), max(starts, default=None), base)
        assert set(base.split(",")) - {""} <= set(found[doc][5].split(","))


@pytest.mark.parametrize(("job", "kinds", "by_start"), [("personal_data_scan", plain.PERSONAL, False), ("secret_scan", plain.SECRETS, True)])
def test_base_spans(spark, folder, texts, job, kinds, by_start):
    found = by_id(getattr(jobs, job)(spark, folder))
    for doc, text in texts.items():
        spans = plain.spans(text, kinds)
        if by_start:
            spans.sort(key=lambda s: (s[1], [*kinds].index(s[0])))
        counts = tuple(sum(s[0] == kind for s in spans) for kind in kinds)
        assert found[doc][: len(kinds) + 1] == (*counts, plain.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans)))


def test_tokens_and_packing(spark, folder, texts):
    start, expected = 0, {}
    for doc in sorted(texts):
        ids = [*plain.token_ids(texts[doc]), 1]
        expected[doc] = (start, len(ids), plain.ids_checksum(ids))
        start += len(ids)
    assert by_id(jobs.token_file_contents(spark, folder)) == expected
    pieces = {}
    for doc, text in texts.items():
        ids = [*plain.token_ids(text), 0]
        pieces |= {(doc, i // 2048): (i, len(ids[i : i + 2048]), plain.ids_checksum(ids[i : i + 2048])) for i in range(0, len(ids), 2048)}
    packed = jobs.packed_sequences(spark, folder).collect()
    assert {(row["doc_id"], row["piece"]): tuple(row)[2:5] for row in packed} == pieces


def test_duplicates_and_benchmarks(spark, folder, texts):
    same = defaultdict(list)
    for doc, text in sorted(texts.items()):
        same[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc)
    expected = {doc: (docs[0], len(docs), doc == docs[0], plain.sha256(text)) for text, docs in same.items() for doc in docs}
    assert by_id(jobs.exact_duplicates(spark, folder)) == expected
    prints = by_id(jobs.near_duplicate_groups(spark, folder))
    assert {doc: found[0] for doc, found in prints.items()} == {doc: f"{plain.fingerprint(text):016x}" for doc, text in texts.items()}
    items = [(row["item_id"], row["text"]) for row in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    found = by_id(jobs.contaminated_documents(spark, folder))
    for doc, text in [*texts.items()][:60]:
        words, hit, own = plain.contamination(text, items)
        assert found[doc] == (words, hit, len(own), plain.sha256(",".join(own)), hit > 0)


def test_pipeline_packs_what_its_stages_keep(spark, folder, texts):
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = {row["doc_id"] for row in rows}
    exact = by_id(jobs.exact_duplicates(spark, folder))
    leaked = by_id(jobs.contaminated_documents(spark, folder))
    assert 0.3 * len(texts) < len(kept) < len(texts)
    assert len({exact[doc][0] for doc in kept}) == len(kept) and not any(leaked[doc][-1] for doc in kept)
    lengths = defaultdict(int)
    for row in rows:
        lengths[row["sequence_id"]] += row["length"]
    assert max(lengths.values()) <= 2048
    assert sum(lengths.values()) == sum(len(plain.token_ids(texts[doc])) + 1 for doc in kept)
