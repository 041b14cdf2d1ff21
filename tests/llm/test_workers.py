"""What tasks leave behind in a Python worker."""

from __future__ import annotations

import subprocess
import sys

import pyarrow as pa

#: Sizes all texts of a stream and prints the MB that the process holds more than before.
TASK = r"""
import re, sys
import pyarrow as pa
from contigflow.llm.near_duplicates import _size_documents

def held():
    with open("/proc/self/smaps_rollup") as file:
        return sum(map(int, re.findall(r"\nPss_Anon:\s+(\d+)", file.read()))) / 1024

def arrived():
    with open(sys.argv[1], "rb") as file, pa.ipc.open_stream(file) as reader:
        yield from reader

before = held()
for sized in _size_documents(5)(arrived()):
    pass
print(held() - before)
"""


def test_a_finished_task_keeps_no_room_for_texts(tmp_path):
    texts = [" ".join(f"word{k}" for k in range(row, row + 50 + row * 7919 % 400)) for row in range(10_000)]  # made up, 20 MB
    batch = pa.record_batch({"doc_id": pa.array(range(10_000)), "text": pa.array(texts)})
    with pa.ipc.new_stream(str(tmp_path / "texts"), batch.schema) as writer:
        for _ in range(3):
            writer.write_batch(batch)
    run = subprocess.run([sys.executable, "-c", TASK, str(tmp_path / "texts")], capture_output=True, text=True, check=True)
    assert float(run.stdout) < 45
