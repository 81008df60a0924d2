"""creditlens: explained credit-qualification scoring for small-business survey data on Spark.

The package turns raw survey answers, uploaded CSV files, business registry profiles,
sales records and a log of earlier model scores into validated tables, model-ready
features, trained classifiers, batch scores, evaluation reports and per-feature
explanations.  Every step is a Spark DataFrame job: nothing passes whole through the
driver except small fitted statistics and models.

Layout:
    sources/    reading tables and raw uploads, writing sinks
    functions/  column expressions (text cleaning, dates, labels, hashing)
    operators/  reusable DataFrame operators (quality checks, preprocessing,
                features, statistics, ranks, metrics, explanations)
    ml/         model training, the saved scoring bundle, tree extraction
    plans/      the named jobs: each takes (spark, data_dir) and returns a DataFrame
    streaming/  Structured Streaming jobs over arriving survey, sales and score files
"""

__version__ = "0.1.0"
