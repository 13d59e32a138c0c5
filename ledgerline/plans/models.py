"""The model graph of one book: staging views and analytics tables.

``Book`` wires the operators together lazily. Nothing runs until a caller
writes or collects a model, and each model is one Catalyst plan over the
source scans, so pruning and pushdown reach the Parquet files. Price plans
and regions are lookup tables of a few rows, which Spark broadcasts by their
file size, so every join against them is a map-side lookup.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.policy import DEFAULT_POLICY, Policy
from ledgerline.operators import billing, dimensions, ledger, staging, status
from ledgerline.sources.tables import Sources, read_sources


@dataclass
class Book:
    sources: Sources
    policy: Policy = field(default=DEFAULT_POLICY)

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str, policy: Policy = DEFAULT_POLICY) -> "Book":
        return cls(read_sources(spark, source_dir), policy)

    # staging
    @cached_property
    def stg_regions(self) -> DataFrame:
        return staging.stg_regions(self.sources.regions)

    @cached_property
    def stg_reps(self) -> DataFrame:
        return staging.stg_reps(self.sources.reps)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.sources.customers)

    @cached_property
    def stg_deals(self) -> DataFrame:
        return staging.stg_deals(self.sources.deals)

    @cached_property
    def stg_contracts(self) -> DataFrame:
        return staging.stg_contracts(self.sources.contracts)

    @cached_property
    def stg_payments(self) -> DataFrame:
        return staging.stg_payments(self.sources.payments)

    # analytics
    @cached_property
    def payment_log(self) -> DataFrame:
        return ledger.payment_log(self.stg_payments, self.stg_deals, self.stg_contracts, self.policy)

    @cached_property
    def milestones(self) -> DataFrame:
        return ledger.milestones(self.stg_payments, self.stg_deals, self.stg_contracts, self.policy)

    @cached_property
    def fct_billing_cycle(self) -> DataFrame:
        return billing.fct_billing_cycle(self.stg_contracts, self.stg_deals, self.payment_log, self.policy)

    def contract_status_current(self, as_of: dt.date | str | None = None) -> DataFrame:
        return status.contract_status_current(self.fct_billing_cycle, as_of, self.policy)

    def contract_status_as_of(self, as_of: dt.date | str | None = None) -> DataFrame:
        return status.contract_status_as_of(self.fct_billing_cycle, as_of, self.policy)

    @cached_property
    def contract_status_historical(self) -> DataFrame:
        return status.contract_status_historical(self.fct_billing_cycle, self.stg_contracts, self.policy)

    @cached_property
    def contract_acq(self) -> DataFrame:
        return dimensions.contract_acq(self.stg_contracts, self.stg_deals, self.stg_reps, self.policy)

    @cached_property
    def dim_contracts(self) -> DataFrame:
        return dimensions.dim_contracts(
            self.stg_contracts, self.stg_customers, self.stg_reps, self.stg_regions, self.stg_deals
        )
