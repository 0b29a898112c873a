-- uses: class_type_retention_association
SELECT class_type, retention_rate_30d
FROM class_type_retention_association WHERE class_type IS NOT NULL
