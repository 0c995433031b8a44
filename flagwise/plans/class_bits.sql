-- Padded and unpadded base-2 text of every class in the saved models.
WITH c AS (SELECT class_a AS class FROM svm_models UNION SELECT class_b FROM svm_models)
SELECT CAST(class AS BIGINT) AS class, lpad(bin(class), 4, '0') AS bits, bin(class) AS bits_unpadded FROM c
