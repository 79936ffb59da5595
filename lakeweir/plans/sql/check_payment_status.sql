SELECT id, compra_id, status FROM pagamento WHERE status NOT IN ('Pago', 'Rejeitado', 'Expirado')
