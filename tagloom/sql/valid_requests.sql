-- Logged requests whose parameters can be answered.
SELECT r.* FROM page_requests r JOIN request_validation v USING (request_id) WHERE v.valid
