"""Operators for preparing language-model training data with Spark.

Each module holds one operator with its general interface and the job that
applies it to a tables folder. Nothing else in ``orderlake`` imports this
package.
"""
