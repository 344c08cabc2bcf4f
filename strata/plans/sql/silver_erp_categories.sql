-- ERP categories copied unchanged.
SELECT ID AS id, CAT AS cat, SUBCAT AS subcat, MAINTENANCE AS maintenance FROM erp_px_cat_g1v2
