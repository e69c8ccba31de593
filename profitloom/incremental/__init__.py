"""Stored tables that are updated incrementally, without a full rebuild."""

from profitloom.incremental.master import StoredMaster
from profitloom.incremental.profiles import StoredProfiles
from profitloom.incremental.restatement import RestatedMaster
from profitloom.incremental.retention import StoredRetention

__all__ = ["RestatedMaster", "StoredMaster", "StoredProfiles", "StoredRetention"]
