"""Batch jobs that turn landed pages into published marts, run individually or as a resumable pipeline."""
