"""Preparing text for language-model training: one module per operator.

Every operator is a ``DataFrame -> DataFrame`` function over documents
(``doc_id``, ``text``, ...) or web pages (``page_id``, ``url``, ``html``).
The functions named after what they return take ``(spark, data_dir)`` and run
an operator over a stored data set.
"""
