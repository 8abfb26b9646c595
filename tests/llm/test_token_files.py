"""Token files: round trips through the tokenizers library's ids, and single tokens by their place."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.fs
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from harvestpanel.llm import token_files

TEXTS = ["The first text.", None, "", "é ▁ ½ <|endoftext|> \n\n b", "word " * 5000, "x" * 3000, "The first text."]


@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=3000), st.data())
@settings(max_examples=60, deadline=None)
def test_any_run_of_ids_comes_back(ids, data):
    ids = np.array(ids, np.uint32)
    written = b"".join(token_files.to_bytes({"starts": np.array([0, len(ids)])} | token_files.coded(ids)))
    read = token_files.TokenFile(written)
    start = data.draw(st.integers(0, len(ids)))
    end = data.draw(st.integers(start, len(ids)))
    assert read.ids(0, len(ids)).tolist() == ids.tolist()
    assert read.ids(start, end).tolist() == ids[start:end].tolist()


@pytest.mark.parametrize("file_tokens", [1 << 24, 50])
def test_documents_come_back_in_order(spark, monkeypatch, file_tokens):
    monkeypatch.setattr(token_files, "FILE_TOKENS", file_tokens)
    monkeypatch.setattr(token_files, "READ_TOKENS", 40)
    monkeypatch.setattr(token_files, "blocks", lambda texts: _blocks(texts, 100))
    model = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(i * 3 % 70, TEXTS[i % len(TEXTS)], "row", "file") for i in range(70)] + [(None, "no id", "", "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, row string, file string").repartition(4)
    files = token_files.write_tokens(frame, model)
    found = token_files.read_tokens(files).orderBy("start").collect()
    encode, at = Tokenizer.from_file(model), 0
    for row, (doc_id, text, *_) in zip(found, sorted(rows, key=lambda x: (x[0] is not None, x[0])), strict=True):
        ids = [*encode.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, at, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        at += len(ids)
    listed = files.collect()
    assert sum(x.tokens for x in listed) == at and sum(x.documents for x in listed) == 71
    assert (len(listed) > 10) == (file_tokens == 50)
    system, path = pyarrow.fs.FileSystem.from_uri(listed[-1].file)
    with system.open_input_file(path) as file:
        one = token_files.TokenFile(file.read_buffer())
    assert one.ids(2, 3).tolist() == one.ids(0, 5).tolist()[2:3]


_blocks = token_files.blocks


def test_an_empty_table_has_no_files(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), model)
    assert files.count() == 0
    assert token_files.read_tokens(files).count() == 0


def test_other_files_are_refused():
    with pytest.raises(ValueError):
        token_files.TokenFile(b"something else, long enough")
