-- The receipts table unchanged.
SELECT * FROM individual_contribution
