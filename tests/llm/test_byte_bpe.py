import base64
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import tiktoken

from lodgewatch.llm import byte_bpe
from lodgewatch.llm.queries import tokenizer_path
from lodgewatch.llm.token_rollups import SPLIT
from tests.llm.brute import documents, prose


def test_equals_tiktoken_and_decodes_to_the_text(spark):
    ranks = byte_bpe.read_ranks(tokenizer_path())
    coder = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    odd = ["", None, " ", "\n\n  a", "it's   we'll", "日本語テキスト 12½", "🙂🙂 ok", "<|endoftext|>", "a" * 700, "#" * 500 + "\x00́é", "ab" * 200]
    rows = list(enumerate([*odd, *(prose(rng, n) for n in (1, 50, 3000)), "it's", "it's"]))
    found = {r["doc_id"]: r for r in byte_bpe.encode_documents(documents(spark, rows), ranks).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        assert np.frombuffer(found[i]["token_ids"], "<u4").tolist() == coder.encode_ordinary(text or "")
        assert bytes(found[i]["decoded"]) == (text or "").encode()
    assert byte_bpe.encode_documents(documents(spark, []), ranks).count() == 0


def test_ranks_are_read_from_lines(tmp_path):
    path = os.path.join(tmp_path, "own.tiktoken")
    with open(path, "wb") as f:
        f.write(base64.b64encode(b" a") + b" 7\n" + base64.b64encode(b"\xff") + b" 3\n")
    assert byte_bpe.read_ranks(path) == {b" a": 7, b"\xff": 3}


def test_a_block_holds_its_codes_once():
    texts = [[f" w{(i * j) % 997}" for j in range(1000)] for i in range(1000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(1000)), pa.array(texts)], names=["doc_id", "pieces"])
    each = byte_bpe._blocks(pa.array([b" w1", b" w2"]))
    tracemalloc.start()
    (block,) = each(iter([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    codes = np.frombuffer(block.column("codes")[0].as_buffer(), np.int32)
    named = [b" w1", b" w2", *block.column("pieces")[0].as_py()]
    assert [named[c].decode() for c in codes[5000:7000]] == texts[5] + texts[6]
    assert peak < 1.5 * codes.nbytes
