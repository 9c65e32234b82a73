"""The command-line runner writes a named job's result and refuses to replace it."""

import os
import subprocess
import sys
import tempfile

import pyarrow.parquet as pq

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args):
    env = dict(os.environ, PYTHONPATH=REPO)
    return subprocess.run([sys.executable, "-m", "coview", *args, "--master", "local[2]"],
                          env=env, capture_output=True, text=True, timeout=600)


def test_cli_writes_result_once(data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "clicks")
    data = os.path.join(data_root, "sf0.001")
    first = _run("product_clicks", data, out)
    assert first.returncode == 0, first.stderr[-2000:]
    table = pq.read_table(out)
    assert table.column_names == ["product_key", "n_clicks"]
    assert table.num_rows > 0
    again = _run("product_clicks", data, out)
    assert again.returncode != 0
    assert pq.read_table(out).num_rows == table.num_rows


def test_cli_rejects_unknown_job(data_root):
    bad = _run("no_such_job", data_root, "/nonexistent/out")
    assert bad.returncode != 0
    assert "invalid choice" in bad.stderr


def test_cli_stores_tables_in_the_work_folder(data_root):
    top = tempfile.mkdtemp(prefix="cli-")
    data, out, work = os.path.join(data_root, "sf0.001"), os.path.join(top, "out"), os.path.join(top, "work")
    done = _run("rebuild_recommendations", data, out, "--work", work)
    assert done.returncode == 0, done.stderr[-2000:]
    assert pq.read_table(out).num_rows > 0 and os.listdir(os.path.join(work, "runs"))
