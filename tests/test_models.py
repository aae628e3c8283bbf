import os

from pyspark.ml import PipelineModel

from topicflow.plans import inputs
from topicflow.plans.evaluation_jobs import model_save, predictions_export
from topicflow.plans.models import describe_model, load_model, save_model
from topicflow.plans.training import test_rows as rows_to_test
from topicflow.workspace import work_root


def test_saving_again_replaces_without_deleting(spark, small_tables, scratch):
    model = inputs.corpus_model(spark, small_tables)
    folder = os.path.join(scratch, "model")
    first = save_model(spark, model, folder)
    second = save_model(spark, model, folder)
    assert first != second and os.path.isdir(first) and os.path.isdir(second)
    loaded = load_model(spark, folder)
    described = describe_model(spark, loaded).first()
    assert described["num_features"] == 10_000 and described["num_classes"] == 5
    assert described["class_names"] == ["entertainment", "health", "money", "sport", "politics"]
    posts = inputs.labelled_posts(spark, small_tables)
    before = sorted(model.transform(posts).select("sentence", "prediction").collect())
    after = sorted(loaded.transform(posts).select("sentence", "prediction").collect())
    assert before == after


def test_a_second_export_replaces_the_first(spark, small_tables, tables):
    predictions_export(spark, tables)
    found = predictions_export(spark, small_tables)
    assert found.count() == rows_to_test(inputs.training_sets(spark, small_tables)).count()


def test_a_second_save_replaces_the_first(spark, small_tables):
    first, second = (model_save(spark, small_tables).first() for _ in range(2))
    assert first == second
    saved = PipelineModel.load(f"{work_root(spark)}/saved-model")
    posts = inputs.labelled_posts(spark, small_tables)
    expected = inputs.news_model(spark, small_tables).transform(posts).select("sentence", "prediction")
    assert sorted(saved.transform(posts).select("sentence", "prediction").collect()) == sorted(expected.collect())
