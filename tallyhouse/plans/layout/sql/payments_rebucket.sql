-- The bucket comes from Spark's own hash, so that column is left out.
SELECT * FROM payments
