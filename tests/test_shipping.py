"""The page parser must reach Spark's Python workers without an installed package."""

import os
import subprocess
import sys
import tempfile
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_parse_runs_from_another_folder(sf001):
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {REPO!r})
        from innsight.session import build_session
        from innsight.plans import page_jobs
        spark = build_session("local[2]", 2)
        print("offers", page_jobs.extract_offers(spark, {sf001!r}).count())
        spark.stop()
    """)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    with tempfile.TemporaryDirectory() as work:
        done = subprocess.run([sys.executable, "-c", script], cwd=work, env=env,
                              capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "offers " in done.stdout and not done.stdout.strip().endswith("offers 0")
