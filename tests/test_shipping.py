"""Task-side Python code must reach executors that do not have the package."""

import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = f"""
import sys
sys.path.insert(0, {REPO!r})
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
from tessera.operators.topics import major_topics
xml = '<MedlineCitation X="1"><DescriptorName MajorTopicYN="Y">D<i>x</i>E</DescriptorName></MedlineCitation>'
recs = spark.createDataFrame([("f", 1, xml)], "path string, record_no int, xml string")
print([list(r.topics) for r in major_topics(recs).collect()])
"""


def test_udf_operators_run_where_the_package_is_not_importable():
    workdir = tempfile.mkdtemp(prefix="tessera-elsewhere-")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", SCRIPT], cwd=workdir, env=env, capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "[['DxE']]" in out.stdout


NO_CHECKPOINT_SCRIPT = f"""
import sys
sys.path.insert(0, {REPO!r})
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.sparkContext.getCheckpointDir() is None
from tessera.operators.ranking import sample_negatives
pos = spark.createDataFrame([(1, 10), (2, 11)], "user_id bigint, item_id bigint")
cat = spark.createDataFrame([(10,), (11,), (12,)], "item_id bigint")
rows = sample_negatives(pos, cat, seed=1).collect()
print(len(rows), spark.sparkContext.getCheckpointDir() is not None)
"""


def test_local_session_without_checkpoint_folder_gets_one():
    workdir = tempfile.mkdtemp(prefix="tessera-noconf-")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    env["SPARK_CONF_DIR"] = workdir
    out = subprocess.run(
        [sys.executable, "-c", NO_CHECKPOINT_SCRIPT], cwd=workdir, env=env, capture_output=True, text=True, timeout=600
    )
    assert out.returncode == 0, out.stderr[-2000:]
    assert "2 True" in out.stdout
