"""Quality classification deletes its intermediate training tables once the documents are scored."""

from courseshelf.files import Folder
from courseshelf.llm.quality import classify_quality
from courseshelf.scratch import get_shared_folder


def test_scratch_folder_retains_only_scores_and_duplicate_texts(spark):
    docs = spark.range(12).selectExpr(
        "id AS doc_id", "'en' AS lang", "concat('a map of river ', id) AS text"
    )
    shared_folder = Folder(spark, get_shared_folder(spark))
    before = set(shared_folder.names())
    predictions = classify_quality(docs, docs.filter("doc_id < 8"), order=2)
    assert (
        len(
            [
                name
                for name in set(shared_folder.names()) - before
                if name.startswith("stage-")
            ]
        )
        == 3
    )
    assert predictions.filter("perplexity > 0").count() == 12


def test_caller_provided_folder_is_not_removed(spark, tmp_path):
    Folder(spark, str(tmp_path)).remove_temporary()
    assert tmp_path.exists()
