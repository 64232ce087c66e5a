-- The drugs that only one opioid list has.
SELECT only_in, ndcnum, generid AS genproduct_id, gennme AS generic_name, prodnme AS product_name
FROM drug_dictionary
JOIN (SELECT ndcnum, min(list_name) AS only_in FROM opioid_code_lists
      GROUP BY ndcnum HAVING count(DISTINCT list_name) = 1) USING (ndcnum)
