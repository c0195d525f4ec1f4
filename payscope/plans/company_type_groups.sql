SELECT DISTINCT company_type_group FROM companies
