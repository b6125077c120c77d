"""quarry: batch analytics on Spark for text, film ratings, census, spectra, access requests and photos.

Stateless steps are functions from DataFrames to a DataFrame (``quarry.operators``,
``quarry.functions``); table readers and writers live in ``quarry.sources``; each
end-to-end job is a function ``job(spark, data_dir) -> DataFrame`` in ``quarry.plans``;
incremental jobs over streams live in ``quarry.streaming``; fitted models that MLlib
lacks (boosted stumps, kernel features) live in ``quarry.models``.
"""

__all__ = ["session"]
