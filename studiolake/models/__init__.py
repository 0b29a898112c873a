"""Churn, no-show and engagement models, trained with Spark ML without sampling."""
