"""Test that working memory is released to the OS after a step completes."""

import platform
import subprocess
import sys
from pathlib import Path
from unittest.mock import patch

import pytest

from curbline.frames import create_small_df
from curbline.llm import quality
from tests.llm.corpora import make_documents_df

RELEASE_MEMORY_SCRIPT = """
import numpy as np
from curbline.llm.batches import release_memory

def resident_pages():
    return int(open("/proc/self/statm").read().split()[1])

start = resident_pages()
arrays = [np.ones(4096) for _ in range(2000)]
result, peak = arrays[-1], resident_pages()
del arrays
release_memory()
print((resident_pages() - start) / (peak - start))
"""


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="other heaps can't be trimmed"
)
def test_releases_freed_heap_memory_below_live_allocation():
    command = [sys.executable, "-c", RELEASE_MEMORY_SCRIPT]
    root = Path(__file__).parents[2]
    assert float(subprocess.check_output(command, cwd=root)) < 0.2


def test_training_releases_memory(spark):
    docs = make_documents_df(spark, [(1, "a b"), (2, "C!!")])
    labels = create_small_df(spark, [(1, 1), (2, 1)], "doc_id long, quality int")
    with patch.object(quality, "release_memory") as mock_release:
        quality.train_quality_model(docs, labels)
    mock_release.assert_called_once_with()
