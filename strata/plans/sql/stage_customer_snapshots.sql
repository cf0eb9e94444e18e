WITH d AS (SELECT DISTINCT * FROM customer_snapshots),
c AS (SELECT *, count(*) OVER (PARTITION BY process_batch_key, customer_id) AS copies FROM d)
SELECT * EXCLUDE (reasons), len(reasons) = 0 AS valid, reasons FROM (
    SELECT * EXCLUDE (copies), list_sort(list_filter([
        CASE WHEN customer_id IS NULL OR customer_name IS NULL OR bill_to_customer_id IS NULL
                  OR customer_category_id IS NULL OR primary_contact_person_id IS NULL OR delivery_method_id IS NULL
                  OR delivery_city_id IS NULL OR account_opened_date IS NULL OR standard_discount_percentage IS NULL
                  OR is_statement_sent IS NULL OR is_on_credit_hold IS NULL OR payment_days IS NULL
                  OR phone_number IS NULL OR website_url IS NULL OR delivery_address_line1 IS NULL
                  OR delivery_postal_code IS NULL OR last_edited_by IS NULL OR valid_from IS NULL
                  OR valid_to IS NULL OR process_batch_key IS NULL THEN 'required' END,
        CASE WHEN length(customer_name) > 100 OR length(phone_number) > 20 OR length(website_url) > 256
                  OR length(delivery_address_line1) > 60 OR length(delivery_address_line2) > 60
                  OR length(delivery_postal_code) > 10 THEN 'length' END,
        CASE WHEN copies > 1 THEN 'duplicate_grain' END], lambda x: x IS NOT NULL)) AS reasons
    FROM c
)
