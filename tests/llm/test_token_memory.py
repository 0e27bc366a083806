"""Check packing jobs for memory and thread leaks. Spark reuses Python workers, so leaks affect all later jobs."""

import gc
import os
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import pyarrow as pa
from tokenizers import Tokenizer

from jobweave.llm.jobs import TOKENIZER_FILE
from jobweave.llm.kernels.token_ids import make_id_encoder
from tests.llm.support import SYLLABLES, generate_text


def read_process_status(field):
    return int(Path("/proc/self/status").read_text().split(f"{field}:")[1].split()[0])


def left_by_jobs(count):
    """Return (thread count, anonymous RSS in MiB) at baseline and after each job, using a new tokenizer per job."""
    texts = pa.array(
        [generate_text(30_000, language, language) for language in SYLLABLES]
    )
    resource_usage = [
        (read_process_status("Threads"), read_process_status("RssAnon") >> 10)
    ]
    for _ in range(count):
        make_id_encoder(
            Tokenizer.from_file(
                os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
            )
        )(texts)
        gc.collect()
        pa.default_memory_pool().release_unused()
        resource_usage.append(
            (read_process_status("Threads"), read_process_status("RssAnon") >> 10)
        )
    return resource_usage


def test_worker_does_not_leak_memory_or_threads_across_jobs(monkeypatch):
    # Simulate an eight-core machine regardless of the test host.
    monkeypatch.setenv("RAYON_NUM_THREADS", "8")
    monkeypatch.setenv("TOKENIZERS_PARALLELISM", "true")
    with ProcessPoolExecutor(1, get_context("spawn")) as worker:
        thread_counts, rss_mib = zip(*worker.submit(left_by_jobs, 12).result())
    assert rss_mib[-1] - rss_mib[3] < 20
    assert thread_counts[-1] == thread_counts[0]
