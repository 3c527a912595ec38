-- One deposit per raw log that decodes.
SELECT deposit.* FROM ${decodable_logs}
