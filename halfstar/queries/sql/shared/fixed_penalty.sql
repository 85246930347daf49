-- The penalty that is used where none is tuned.
penalty AS (SELECT 5::DOUBLE AS lam)
