"""Jobs that each extract one call detail field, running only the rule for that field."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callweave.plans.transcripts import extract_raw_call_fields


def representative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the representative's name from each call."""
    return extract_raw_call_fields(spark, data_dir, "representative")


def customer_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the customer's name from each call."""
    return extract_raw_call_fields(spark, data_dir, "customer_name")


def claim_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each call's claim number, or ``NotFound`` if there is none."""
    return extract_raw_call_fields(spark, data_dir, "claim_number")


def policy_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each call's policy number, or ``NotFound`` if there is none."""
    return extract_raw_call_fields(spark, data_dir, "policy_number")


def call_to_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first action the customer was asked to take."""
    return extract_raw_call_fields(spark, data_dir, "call_to_action")


def issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first sentence in which the customer reports a problem."""
    return extract_raw_call_fields(spark, data_dir, "issue")


def resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first sentence in which the representative describes a resolution."""
    return extract_raw_call_fields(spark, data_dir, "resolution")


def next_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all follow-up actions the representative promised."""
    return extract_raw_call_fields(spark, data_dir, "next_steps")


def mode_of_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the channel on which an update was promised."""
    return extract_raw_call_fields(spark, data_dir, "mode_of_update")


def response_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the customer's preferred response channel."""
    return extract_raw_call_fields(spark, data_dir, "response_mode")
